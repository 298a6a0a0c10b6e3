"""Vector search, near-duplicate vectors and page texts against plain versions on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.cosine import near_vectors
from larder.llm.topk import quantized, top_k
from larder.llm.webpages import blocks, main_text


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 12))
    rows = [(i, (centres[i % 40] + 0.15 * rng.normal(size=12)).tolist()) for i in range(400)]
    odd = [(400, None), (401, []), (402, [0.0] * 12), (403, [float("nan")] * 12), (404, [1.0, None]), (405, rows[0][1]), (406, [1.0, 2.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").cache()


def as_matrix(vectors):
    rows = [r for r in vectors.collect() if r.vector and all(x is not None and np.isfinite(x) for x in r.vector)]
    return np.array([r.vec_id for r in rows]), np.array([list(r.vector) + [0.0] * (12 - len(r.vector)) for r in rows])


def test_near_vectors(vectors):
    ids, rows = as_matrix(vectors)
    ids, rows = ids[(rows != 0).any(axis=1)], rows[(rows != 0).any(axis=1)]
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    component = ids.copy()
    for _ in ids:
        component = np.array([min([component[i], *component[linked[i]]]) for i in range(len(ids))])
    expected = {i: (n, c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), component.tolist(), strict=True)}
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors).collect()}
    assert found == {i: expected.get(i, (0, i)) for i in range(407)}


def test_top_k(vectors):
    ids, rows = as_matrix(vectors)
    rows = np.floor(rows * 256).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = rows @ rows[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        expected |= {(int(ids[q]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)}
    found = top_k(vectors.select("vec_id", quantized(F.col("vector")).alias("vector")), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == expected
    assert top_k(vectors.limit(0).select("vec_id", quantized(F.col("vector")).alias("vector")), F.lit(True)).count() == 0


def test_rows_that_repeat_an_id_are_vectors_of_their_own(spark):
    rows = [(50, [1.0, 0.0]), (50, None), (50, [1.0, 0.0]), (50, [0.0, 1.0]), (7, [0.0, 2.0]), (8, [3.0, 0.1]), (9, [3.0, 0.0]), (None, [1.0, 0.0])]
    given = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in near_vectors(given).collect())
    assert found == [(0, 0, 0), (7, 1, 7), (8, 3, 8), (9, 3, 8), (50, 0, 50), (50, 1, 7), (50, 3, 8), (50, 3, 8)]
    best = top_k(given.select("vec_id", quantized(F.col("vector")).alias("vector")), F.col("vec_id") == 50, k=2).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in best) == sorted(
        [(1, 8, 768 * 256), (2, 9, 768 * 256)] * 2 + [(1, 7, 512 * 256), (2, 8, 25 * 256)])


def test_article_without_the_other_parts(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><div class='cookie-notice'>We use</div><article>"
            "<h1>A &amp; B</h1><p>One <b>two</b><br>three<p>four<aside>no</aside><div class='comments'><p>bad</div><script>var t='</p>'</script>"
            "<ul><li>x<li>y</ul><form>q</form></article><footer>f</footer>")
    # Without an article element, a text that all pages of the site share tells that a branch isn't the article.
    plain = [(i, f"http://b.example/{i}", f"<body><div class='top'>Welcome</div><div class='text'><p>Story number {i}</p></div>") for i in range(2, 22)]
    rows = spark.createDataFrame([(1, "http://a.example/1", page), *plain, (90, None, None), (91, "x", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(rows).collect()}
    assert found == {1: "A & B\n\nOne two three\n\nfour\n\nx\n\ny", 90: "", 91: ""} | {i: f"Story number {i}" for i in range(2, 22)}


def test_texts_that_a_site_repeats_inside_its_articles_go(spark):
    def page(story, top="Our readers pay for this."):
        return f"<body><article><h1>Title {story}</h1><div class='box'>{top}</div><p>Story {story}</p></article>"

    large = [(i, f"http://a.example/{i}", page(i)) for i in range(20)]
    small = [(i, f"http://b.example/{i}", page(i)) for i in range(20, 24)]
    single = [(30, "http://c.example/", page(30))]
    # The same page at many addresses says nothing about its parts.
    copies = [(i, f"http://d.example/?ref={i}", page("same")) for i in range(40, 60)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(large + small + single + copies, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nStory {i}" for i in range(24)} | {30: "Title 30\n\nOur readers pay for this.\n\nStory 30"} | {
        i: "Title same\n\nOur readers pay for this.\n\nStory same" for i in range(40, 60)}


@pytest.mark.parametrize("wrapper", ["div class='has-sidebar'", "div class='no-sidebar wide'", "div id='search-results'", "div class='widget'", "form"])
def test_layout_around_an_article_keeps_it(wrapper):
    page = f"<body><{wrapper}><div class='sidebar'>no</div><article><p>Story</p><div class='comments'><article>no</article></div></article></{wrapper.split()[0]}>"
    assert [text for _, article, text in blocks(page) if article] == ["Story"]
    if "-" in wrapper:
        assert [text for _, _, text in blocks(f"<body><{wrapper}><p>Story</p></div>")] == ["Story"]


@pytest.mark.parametrize(("page", "texts"), [
    ("<p title=don't>one</p><p>it's</p>", ["one", "it's"]),
    ('<p class="x"">one</p>', ["one"]),
    ("<p title='a > b'>one</p><p a= >two<br/>three", ["one", "two three"]),
    ("<article>a<div class='comment-list'>no</div><ul class=related-posts><li>no</ul><p class='shareButtons'>no</p><p>b", ["a", "b"]),
    ("<main><div class='has-sidebar'><article>a<article class='comment'>no</article></article></div></main>", ["a"]),
    ("<article><table><tr><td class=ad>no<tr><td>b</table>", ["b"]),
    ("<p>a <span class='ad'>no <span>no</span> no</span> e</p>", ["a", "e"]),
    ("<p>a < b<!--> c</p><noscript>d<p", ["a < b c", "d"]),
    ("<script>var a='<p>'</script ><svg/>a<textarea>no", ["a"]),
])
def test_markup_is_read_as_browsers_do(page, texts):
    assert [text for _, _, text in blocks(page)] == texts


def test_headings_and_cells_that_a_site_repeats_stay(spark):
    def page(i):
        return (f"<body><article id='post-{i}'><h1>Title {i}</h1><h2 class='part'>Summary</h2><p>Story {i}</p><h2 class='part'>Price</h2>"
                f"<table><tr><td>In stock</td><td>Yes</td></tr><tr><td>Cost</td><td>{i}</td></tr></table><div class='box'>Read our terms.</div></article>")

    rows = spark.createDataFrame([(1, "http://a.example/", page(i)) for i in range(20)], "page_id long, url string, html string")
    assert sorted(r.text for r in main_text(rows).collect()) == sorted(
        "\n\n".join([f"Title {i}", "Summary", f"Story {i}", "Price", "In stock", "Yes", "Cost", str(i)]) for i in range(20))
    assert main_text(rows.limit(0)).count() == 0


def test_very_long_pages_are_read_whole():
    page = "<article>" + "<div>" * 500 + "<p>word &amp; word" * 50_000
    assert len(blocks(page)) == 50_000
    assert blocks("<p a='" * 20_000) == []
