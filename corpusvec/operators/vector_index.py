"""A stored index of vectors for approximate neighbours, in cells that a search reads one by one.

Vectors are scaled to length 1. Centres come from k-means on a bounded sample;
every vector lies in the cell of its nearest centre, a partition of the stored
table. A search reads the cells whose centres are nearest to the query. Equal
vectors are stored once, with their smallest ids, so many copies of a text cost
no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusvec.operators.sizing import materialize, top_k_per_group

#: Vectors in a cell on average, most cells, and vectors that the centres are fitted on.
CELL_SIZE, MOST_CELLS, SAMPLE = 1_000, 4_096, 50_000
#: Cells that a search reads for each query.
PROBES = 8
#: Stored vectors of a cell that meet in one piece of work; for each :data:`PART` of them, its queries are dealt to one more piece.
BLOCK, PART = 16_384, 4_096
#: Cosines that a task holds at once.
SCORES_AT_ONCE = 500_000
#: Equal vectors keep so many ids, one more than a search can return.
MEMBERS = 101
DECIMALS = 9
#: Two hashes of a vector, which together tell it from every other.
KEY = ["number", "check"]


def _units(vectors: DataFrame, id_col: str) -> DataFrame:
    """``(id, unit)``: vectors at length 1, at 12 decimals so that equal directions are equal, without null, empty and zero ones."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.columns
            x, row = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(float), pc.list_parent_indices(lists).to_numpy()
            length = np.sqrt(np.bincount(row, x * x, len(ids)))
            with np.errstate(divide="ignore", invalid="ignore"):
                units = np.round(x / length[row], 12) + 0.0
            ends = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()]).astype("int32")
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(ends), pa.array(units))], ["id", "unit"]).filter(pa.array(length > 0))

    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col("vector").cast("array<double>")).where("id is not null")
    return rows.mapInArrow(scale, "id bigint, unit array<double>")


def _centres(vectors: DataFrame, cells: int, rounds: int = 10) -> np.ndarray:
    """K-means on at most :data:`SAMPLE` vectors, chosen by a hash, in one task."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows.sort_values("number")["unit"].to_list())
        centres = x[:cells].copy()
        for _ in range(rounds):
            near = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(x, -(-len(x) // 1_000))])
            sums = np.zeros_like(centres)
            np.add.at(sums, near, x)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
        return pd.DataFrame({"centre": list(centres)})

    sample = vectors.orderBy(F.xxhash64("number"), "number").limit(SAMPLE).select("number", "unit")
    return np.stack([r.centre for r in sample.groupBy().applyInPandas(fit, "centre array<double>").collect()])


def _matrix(units: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return pc.list_flatten(units).to_numpy().reshape(len(units), -1)


def _nearest_cells(rows: DataFrame, centres: np.ndarray, n: int) -> DataFrame:
    """``rows`` once for each of the ``n`` nearest cells, in column ``cell``."""
    n, names = min(n, len(centres)), [*rows.columns, "cell"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                some = batch.slice(start, 1_000)
                far = _matrix(some["unit"]) @ -centres.T
                cells = far.argmin(1) if n == 1 else np.argpartition(far, n - 1, axis=1)[:, :n].ravel()
                repeated = some.take(pa.array(np.repeat(np.arange(len(some)), n)))
                yield pa.RecordBatch.from_arrays([*repeated.columns, pa.array(cells.astype("int32"))], names)

    return rows.mapInArrow(place, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", cell int")


def build_index(vectors: DataFrame, path: str, id_col: str = "doc_id", cell_size: int = CELL_SIZE) -> None:
    """Store ``(id, vector)`` as an index in the new folder ``path``; null, empty and zero vectors are left out."""
    _units(vectors, id_col).withColumns({"number": F.xxhash64("unit"), "check": F.xxhash64(F.lit(1), "unit")}).write.parquet(f"{path}/units")
    units = vectors.sparkSession.read.parquet(f"{path}/units")
    first = top_k_per_group(units, KEY, [F.col("id")], MEMBERS, "id")
    groups = materialize(first.groupBy(*KEY).agg(F.first("unit").alias("unit"), F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    cells = min(max(groups.count() // cell_size, 1), MOST_CELLS)
    if groups.isEmpty():
        groups.withColumn("cell", F.lit(0)).write.partitionBy("cell").parquet(f"{path}/cells")
        return
    centres = _centres(groups, cells)
    spark = vectors.sparkSession
    spark.createDataFrame([(i, c) for i, c in enumerate(centres.tolist())], "cell int, centre array<double>").coalesce(1).write.parquet(f"{path}/centres")
    _nearest_cells(groups, centres, 1).repartition("cell").write.partitionBy("cell").parquet(f"{path}/cells")


def _nearest_ids(asked: np.ndarray, vectors: np.ndarray, ids: pa.ChunkedArray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest ids of each row of ``asked``, in order: how many each has, the ids, and their cosines."""
    flat, sizes = pc.list_flatten(ids).to_numpy(), pc.list_value_length(ids).to_numpy().astype("int64")
    starts, sizes = np.cumsum(sizes) - sizes, np.minimum(sizes, k)
    counts, found, cosines = [], [], []
    across = -vectors.T
    strips = max(min(len(vectors) // (4 * k), 16), 1)
    for part in np.array_split(asked, -(-len(asked) * len(vectors) // SCORES_AT_ONCE)):
        far = part @ across
        # The nearest of each few vectors: the k-th of them is at least as far as the k-th of all.
        width = len(vectors) // strips
        best = far[:, :width].copy()
        for start in range(width, width * strips, width):
            np.minimum(best, far[:, start : start + width], out=best)
        kth = min(k, width) - 1
        last = np.partition(best, kth, axis=1)[:, kth : kth + 1]
        # Vectors as near as the last one chosen can have smaller ids.
        row, col = np.divmod(np.flatnonzero(far <= np.round(last, DECIMALS) + 0.5 * 10**-DECIMALS + 10 ** -(DECIMALS + 3)), len(vectors))
        cosine = np.round(-far[row, col], DECIMALS + 3)
        each = sizes[col]
        at = np.arange(each.sum()) + np.repeat(starts[col] - np.cumsum(each) + each, each)
        row, cosine, near = np.repeat(row, each), np.repeat(cosine, each), flat[at]
        order = np.lexsort((near, -cosine.round(DECIMALS), row))
        row = row[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        counts.append(np.bincount(row[kept], minlength=len(part)))
        found.append(near[order][kept])
        cosines.append(cosine[order][kept])
    return np.concatenate(counts), np.concatenate(found), np.concatenate(cosines)


def _best_of(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """``(number, check, near)``: the ``k`` nearest ids for each distinct query, from stored vectors of the same cell.

    ``near`` lists ``(far, neighbour, cosine)`` and sorts by cosine, then id. One
    such list leaves each cell for a query, so little is left to merge.
    """
    sizes = stored.groupBy("cell").agg(F.count("*").alias("n"))
    sizes = F.broadcast(sizes.select("cell", *[F.ceil(F.col("n") / size).cast("int").alias(name) for name, size in (("parts", PART), ("blocks", BLOCK))]))
    own = lambda pieces: F.pmod(F.col("number"), F.col(pieces)).cast("int")
    every = lambda pieces: F.explode(F.sequence(F.lit(0), F.col(pieces) - 1))
    left = queries.join(sizes, "cell").withColumn("part", own("parts")).withColumn("block", every("blocks")).select("cell", "part", "block", *KEY, "unit")
    right = stored.join(sizes, "cell").withColumn("block", own("blocks")).withColumn("part", every("parts")).select("cell", "part", "block", "unit", "ids")

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not (len(asked) and len(rows)):
            return schema.empty_table()
        counts, found, cosines = _nearest_ids(_matrix(asked["unit"]), _matrix(rows["unit"]), rows["ids"], k)
        near = pa.StructArray.from_arrays([pa.array(-cosines.round(DECIMALS)), pa.array(found), pa.array(cosines)], fields=[*schema.field("near").type.value_type])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype("int32")), near, type=schema.field("near").type)
        return pa.table([asked["number"], asked["check"], lists], schema=schema)

    member = pa.struct([("far", pa.float64()), ("neighbour", pa.int64()), ("cosine", pa.float64())])
    schema = pa.schema([("number", pa.int64()), ("check", pa.int64()), ("near", pa.list_(member))])
    keys = ["cell", "part", "block"]
    kind = "number bigint, check bigint, near array<struct<far: double, neighbour: bigint, cosine: double>>"
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, kind)


def _ranked(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Give each query the nearest ids of its vector but its own."""
    lists = found.groupBy(*KEY).agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))
    others = F.filter("near", lambda n: n["neighbour"] != F.col("id"))
    rows = queries.select("id", *KEY).join(lists, KEY).select("id", F.posexplode(F.slice(others, 1, k)).alias("pos", "n"))
    return rows.select("id", (F.col("pos") + 1).alias("pos"), "n.neighbour", F.least(F.col("n.cosine"), F.lit(1.0)).alias("cosine"))


def neighbours(spark: SparkSession, path: str, k: int = 10, probes: int = PROBES, of: DataFrame | None = None) -> DataFrame:
    """``(id, pos, neighbour, cosine)``: the ``k`` nearest others of the indexed ids, or of those in ``of(id)``.

    Cosines are exact and compared at 9 decimals; ties go to the smaller id. Only
    ``probes`` cells are searched for each, so a few neighbours may be missed.
    ``probes=0`` searches all cells: the exact neighbours, meant for few ids.
    """
    if not 0 < k < MEMBERS:
        raise ValueError(f"k must lie between 1 and {MEMBERS - 1}")
    queries = spark.read.parquet(f"{path}/units")
    stored = spark.read.parquet(f"{path}/cells")
    if stored.isEmpty():
        return spark.createDataFrame([], "id bigint, pos int, neighbour bigint, cosine double")
    asked = stored.select(*KEY, "unit")
    if of is not None:
        queries = queries.join(of.select(F.col("id").cast("bigint").alias("id")).distinct(), "id", "left_semi")
        asked = asked.join(queries.select(*KEY).distinct(), KEY, "left_semi")
    centres = np.stack([r.centre for r in spark.read.parquet(f"{path}/centres").orderBy("cell").collect()])
    asked = _nearest_cells(asked, centres, probes or len(centres))
    return _ranked(_best_of(asked, stored, k + 1), queries, k)
