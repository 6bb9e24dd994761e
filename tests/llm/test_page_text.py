import random

from corpusvec.llm.page_text import extract_page_text, visible_text


def test_blocks_lists_and_tables():
    page = """<!doctype html><title>t</title><style>p{}</style><p>One <b>bold</b>
      word<p>Two<ul><li>a<li>b<ul><li>c</ul><li>d</ul><ol><li>x<li>y</ol>
      <table><caption>Cap</caption><tr><th>Name<th>N<tr><td>Anna<td>1<tr><td>B<td>22</table>tail<br>next
      <pre>a\n  b</pre><div hidden>no</div><div style="display: none">no</div>5 &lt; 6 &amp; 7 < 8<script>"</p>"</script>"""
    assert visible_text(page).split("\n") == [
        "One bold word", "", "Two", "", "- a", "- b", "  - c", "- d", "", "1. x", "2. y", "", "Cap", "Name  N", "Anna  1", "B     22", "", "tail", "next", "", "a", "  b", "",
        "5 < 6 & 7 < 8",
    ]


def test_odd_markup(spark):
    pages = [(1, None), (2, ""), (3, "<"), (4, "<p"), (5, "</div></p>text<!-- open"), (6, "<div>" * 20_000 + "deep"), (7, "<table><tr><td>" * 200 + "x"), (8, "same"), (8, "same")]
    got = sorted((r.page_id, r.text) for r in extract_page_text(spark.createDataFrame(pages, "page_id bigint, html string")).collect())
    assert got == [(1, ""), (2, ""), (3, "<"), (4, "<p"), (5, "text"), (6, "deep"), (7, "x"), (8, "same"), (8, "same")]


def test_head_ends_without_a_tag():
    assert visible_text("<head><title>T</title><h1>Hi</h1><p>Text") == "Hi\n\nText"
    assert visible_text("<html><head> <meta charset=x><noscript><img></noscript><style>p{}</style> plain <b>text</b>") == "plain text"


def test_only_attributes_that_hide_do_so():
    shown = ['class="nav hidden lg:flex"', 'title="The hidden valley"', "data-x='display:none'", 'style="--display: none"', 'alt="a=b hidden"']
    assert visible_text("".join(f"<p {a}>{i}" for i, a in enumerate(shown))) == "0\n\n1\n\n2\n\n3\n\n4"
    for attribute in ("hidden", "HIDDEN=''", "class=a hidden", 'style="color: red; Display : none"', "style=visibility:hidden", "aria-hidden=true"):
        assert visible_text(f"<p {attribute}>no</p>yes") == "yes", attribute


def test_tables_keep_what_stands_outside_cells():
    assert visible_text("<table><tr><form><td>a<td>b</form></table>") == "a  b"
    assert visible_text("<table><tr><td>a</tr><form><tr><td>b</tr></form></table>") == "a\nb"
    page = "<table>one<tr>two<td>a</td><div>three</div><td>b</td></tr><tbody>four<td>c<tr><td>d<p>e</table>after"
    assert visible_text(page) == "onetwo\nthree\nfour\n\na  b\nc\nd\n\ne\n\nafter"
    assert visible_text("<table><tr><td>a<table></tr><tr><td>b</table>c<td>d</table>") == "a  d\n\nb\n\nc"
    assert visible_text("<table><tr><td>a<tr><table><tr><td>b</table>") == "a\n\nb"
    assert visible_text("<div>" * 600 + "<table><tr><td>a<td>b</table>") == "a b"


def test_cells_keep_their_blocks():
    assert visible_text("<table><tr><td><h1>News</h1><p>One<p>Two<ul><li>a<li>b</ul></table>") == "News\n\nOne\n\nTwo\n\n- a\n- b"
    long = "long text " * 12
    assert visible_text(f"<table><tr><td>home<br>news<td><p>{long}<p>more</table>") == f"home\nnews\n\n{long.strip()}\n\nmore"


def test_spanning_cells_keep_columns_in_line():
    page = "<table><tr><th colspan=2>Name<th>Age<tr><td>Anna<td>Berg<td>31<tr><td rowspan=2>Both<td>x<td>1<tr><td>y<td>2<tr><td rowspan=0>all<td>z<td>3<tr><td>w</table>"
    assert visible_text(page) == "Name        Age\nAnna  Berg  31\nBoth  x     1\n      y     2\nall   z     3\n      w"
    assert visible_text("<table><tr><td colspan=x>a<td rowspan=-1>b<tr><td colspan=99999999999>c</table>") == "a  b\nc"


def test_form_fields_and_dialogs():
    page = "x <select><option>a<option selected>b</select> y <textarea>in\nput &amp; </b></textarea><dialog>no</dialog><dialog open>yes</dialog>"
    assert visible_text(page) == "x b y in put & </b>\nyes"


def test_each_visible_word_of_random_pages_appears_once():
    rng = random.Random(11)
    tags = "p div ul li table tr td th tbody caption b span h2 pre form dialog section blockquote".split()
    for _ in range(300):
        shown, unseen, parts = [], [], []

        def fill(depth):
            for _ in range(rng.randint(1, 4)):
                if depth and rng.random() < 0.7:
                    tag, hide = rng.choice(tags), rng.random() < 0.1
                    attributes = " hidden" * hide + " open" * (tag == "dialog") + rng.choice(["", "", " colspan=2", " rowspan=3"])
                    if hide:  # closed at once, as markup that ends elsewhere would end what is hidden
                        parts.append(f"<span{attributes}>h{len(unseen)}x</span>")
                        unseen.append(f"h{len(unseen)}x")
                        continue
                    parts.append(f"<{tag}{attributes}>")
                    fill(depth - 1)
                    parts.append(f"</{tag}>" * (rng.random() < 0.8))
                else:
                    shown.append(f"w{len(shown)}x")
                    parts.append(f" {shown[-1]} ")

        fill(5)
        text = visible_text("".join(parts))
        assert [text.count(w) for w in shown] == [1] * len(shown), "".join(parts)
        assert not any(w in text for w in unseen), "".join(parts)
