from pyspark.sql import functions as F

from corpusvec.operators.sketches import approx_top_k
from corpusvec.plans import corpus_jobs as J


def test_approx_distinct_words(spark, small):
    exact = J._recent_records(spark, small).select("word").distinct().count()
    est = J.approx_distinct_words(spark, small).first().distinct_words
    assert abs(est - exact) <= 0.02 * exact


def test_approx_top_k_guarantees(spark, small):
    counts = J._recent_records(spark, small).groupBy("word").agg(F.sum(F.coalesce("occurrences", F.lit(0))).alias("cnt"))
    exact = {r.word: r.cnt for r in counts.collect()}
    total = sum(exact.values())
    ranked = sorted((c for c in exact.values() if c > 5), reverse=True)
    c500 = ranked[499] if len(ranked) >= 500 else ranked[-1]
    eps = 1e-4 * total
    got = {r.word: r.cnt_estimate for r in J.approx_vocab_top_k(spark, small).collect()}
    assert len(got) <= 500
    assert all(abs(est - exact[w]) <= eps for w, est in got.items())
    assert all(w in got for w, c in exact.items() if c >= c500 + eps and c > 5)
    assert not any(exact[w] < c500 - eps for w in got)


def test_approx_pair_counts_never_undercount(spark, small):
    exact = {(r.w1, r.w2): r.cnt for r in J.streaming_pair_counts(spark, small).collect()}
    got = {(r.w1, r.w2): r.cnt_estimate for r in J.approx_pair_counts(spark, small).collect()}
    kept = {k: c for k, c in exact.items() if c > 0}
    total = sum(kept.values())
    assert all(k in got and got[k] >= c for k, c in kept.items())
    close = sum(1 for k, c in kept.items() if got[k] <= c + 1e-4 * total)
    assert close >= 0.99 * len(kept)


def test_top_k_of_a_flat_corpus_is_full(spark):
    # 3,000 words of nearly equal weight, none above the allowed error.
    records = spark.range(60_000).selectExpr("concat('w', id % 3000) word", "1 + int(id % 3000 < 600) occurrences")
    got = approx_top_k(records, "word", "occurrences", 500, epsilon=1e-3).collect()
    assert len(got) == 500
    assert all(0 < r.cnt_estimate <= 40 for r in got)
