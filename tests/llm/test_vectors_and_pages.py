"""Linked vectors against all pairs, and the main text of small pages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import page_text
from patronage.llm.page_text import extract_text, page_text_job, shared_lines
from patronage.llm.vector_links import _index, fit_rotations, link_vectors, tables_needed

NAN, INF = float("nan"), float("inf")
ODD = [
    (0, [1.0, 0.0, 0.0]),
    (1, [2.0, 0.1, 0.0]),
    (2, None),
    (3, [0.0, 0.0, 0.0]),
    (4, [1.0, NAN, 0.0]),
    (5, [INF, 0.0, 0.0]),
    (6, [1.0, None, 0.0]),
    (7, [0.0, 1e300, 0.0]),
    (8, [0.0, 1e-30, 0.0]),
    (9, [1.0, 0.45, 0.0]),
    (10, []),
    (11, [-1.0, 0.0, 0.0]),
]


def links(rows) -> dict[int, tuple[int, int]]:
    """Number of links and smallest reachable id of each vector, from all pairs."""
    usable = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = np.array([np.array(v) / np.abs(v).max() for _, v in usable], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near, ids = unit @ unit.T >= 0.9, np.array([i for i, _ in usable])
    component = ids.copy()
    while (lower := np.where(near, component[None, :], ids.max()).min(axis=1)).tolist() != component.tolist():
        component = lower
    found = {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), component, strict=True)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


def test_odd_vectors(spark):
    table = spark.createDataFrame([(*row, "x") for row in ODD], "vec_id bigint, embedding array<double>, node string")
    got = {row.vec_id: (row.n_links, row.component_id) for row in link_vectors(table).collect()}
    assert got == links(ODD)
    assert link_vectors(table.filter("vec_id < 0")).count() == 0


def test_stored_vectors(spark, mid_dir):
    """At least nine tenths of the links are found, and none that is not there."""
    table = spark.read.parquet(f"{mid_dir}/embeddings.parquet")
    expected = links([(row.vec_id, row.embedding) for row in table.collect()])
    got = {row.vec_id: row for row in link_vectors(table).collect()}
    assert got.keys() == expected.keys()
    assert all(row.n_links <= expected[i][0] and row.component_id >= expected[i][1] for i, row in got.items())
    assert sum(row.n_links for row in got.values()) >= 0.9 * sum(n for n, _ in expected.values())
    assert all(row.kept == (i == row.component_id) for i, row in got.items())


def similar_pairs(n: int, most: float = 0.95, dimensions: int = 64) -> np.ndarray:
    """Vectors in pairs whose cosines lie evenly between 0.90 and ``most``; other vectors are far from them."""
    rng = np.random.default_rng(7)
    one, other = rng.normal(size=(2, n, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = np.linspace(0.9001, most, n)[:, None]
    return np.stack([one, cosine * one + np.sqrt(1 - cosine**2) * other], axis=1).reshape(2 * n, dimensions)


def test_links_near_the_threshold(spark):
    vectors = similar_pairs(1500)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    got = {row.vec_id: row.component_id for row in link_vectors(table).collect()}
    assert all(got[i] in (i, i - i % 2) for i in got)
    assert sum(got[i] == i - 1 for i in range(1, len(got), 2)) >= 0.97 * len(got) / 2


@pytest.mark.parametrize("key_bits", [12, 18, 22])
def test_pairs_meet_at_every_table_size(key_bits):
    """Substrings as long as those of millions of vectors still bring similar vectors together."""
    n_tables, vectors = tables_needed(key_bits), similar_pairs(1000, most=0.901)
    others = np.random.default_rng(8).normal(size=(5000, 64))
    centre, projection = fit_rotations(others / np.linalg.norm(others, axis=1, keepdims=True), n_tables * key_bits)
    codes = np.packbits((vectors - centre) @ projection >= 0, axis=1)
    batch = pa.record_batch({"code": [code.tobytes() for code in codes], "node": np.arange(len(codes))})
    buckets = np.concatenate([rows["bucket"].to_numpy() for rows in _index(n_tables, key_bits)([batch])])
    one, other = buckets.reshape(len(vectors) // 2, 2, -1).transpose(1, 0, 2)
    assert (one == other).any(axis=1).mean() >= 0.97


def page(body: str) -> str:
    menu = "<div><p>Start</p><p>Offers of the week</p></div>"
    return f"<html><head><title>T</title></head><body>{menu}{body}<p>All rights reserved</p></body></html>"


@pytest.fixture
def pages(spark, stored):
    rows = [
        (1, "http://h/a/1", page("<p>First  text &amp; more</p><p>Its second<br>block</p>"), "x"),
        (2, "http://h/a/2", page("<p>Another text, quite unlike</p><script>x()</script>"), "x"),
        (3, "http://h/b", "<nav>Menu</nav><article><h1>Title</h1><p>Body</p></article><footer>End</footer>", "x"),
        (4, None, None, None),
        (5, "http://h/a/1", "", "x"),
    ]
    return stored(pages=spark.createDataFrame(rows, "page_id bigint, url string, html string, text string"))


def test_small_pages(spark, pages):
    got = {row.page_id: row.text for row in page_text_job(spark, pages).collect()}
    assert got == {
        1: "First text & more\n\nIts second block",
        2: "Another text, quite unlike",
        3: "Title\n\nBody",
        4: "",
        5: "",
    }


@pytest.fixture
def texts(spark, stored):
    """Text of each page of one host, from its path and html."""

    def run(html: dict[str, str]) -> dict[str, str]:
        rows = [(i, f"http://h/{path}", body) for i, (path, body) in enumerate(html.items())]
        folder = stored(pages=spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1))
        return {row.url.removeprefix("http://h/"): row.text for row in page_text_job(spark, folder).collect()}

    return run


def test_template_inside_marked_articles(texts):
    """Lines that neighbouring articles repeat are deleted, though no tag or class names them."""
    article = "<article><p>Read this in our app</p><p>{}</p><p>Thank you for reading</p></article>"
    bodies = {f"a/{i}": " ".join(f"word{i}x{k}" for k in range(20)) for i in range(3)}
    assert texts({path: article.format(body) for path, body in bodies.items()}) == bodies


def test_sentence_of_two_articles_stays(texts):
    """A third page without the sentence shows that it is no template line."""
    bodies = {f"a/{i}": " ".join(f"word{i}x{k}" for k in range(20)) for i in range(5)}
    shared = {path: "The council meets on Monday" if path in ("a/1", "a/2") else f"Only in {path}" for path in bodies}
    html = {path: f"<article><p>Read on</p><p>{shared[path]}</p><p>{body}</p></article>" for path, body in bodies.items()}
    assert texts(html) == {path: f"{shared[path]}\n\n{body}" for path, body in bodies.items()}


@pytest.mark.parametrize(
    "html",
    [
        '<div class="site has-sidebar"><article>{}</article></div>',
        '<main class="content no-sidebar">{}</main>',
        '<article class="post comments-open">{}</article>',
        "<form><div><article>{}</article></div></form>",
        '<div class="sidebar-layout"><main>{}</main></div>',
        '<div class="comments"><article>First!</article></div><article>{}</article>',
        '<article>{}<form>Your name</form><div class="related-posts">More</div></article>',
    ],
)
def test_elements_around_articles(texts, html):
    """Forms, and classes that tell a state of the page, don't hide the article they hold."""
    assert texts({"a": html.format("<p>Body of the text</p>")}) == {"a": "Body of the text"}


def test_text_does_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(page_text, "BLOCK_PAGES", 16)
    monkeypatch.setattr(page_text, "PAGES_AROUND", 4)
    bodies = [" ".join(f"word{i // 3}x{k}" for k in range(20)) for i in range(90)]
    rows = [(i, f"http://h/{i:03}", f"<p>Menu</p><p>{body}</p><p>{body} edition {i}</p>") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = [sorted(extract_text(pages.repartition(n)).collect()) for n in (1, 40)]
    assert found[0] == found[1]
    assert [row.text for row in found[0]] == [f"{body}\n\n{body} edition {i}" for i, body in enumerate(bodies)]


def test_copies_are_passed_over(texts):
    """A run of copies, some with a changed line, is compared with the next page that is none."""
    menu, end = "".join(f"<p>Menu entry {i}</p>" for i in range(5)), "<p>All rights reserved</p>"
    story = [" ".join(f"word{i}x{k}" for k in range(20)) for i in range(4)]
    runs = {f"a/{i}": [*story[:3], f"{story[3]} edition {i % 3}"] for i in range(7)}
    bodies = runs | {"b/1": ["Something else happened today"]}
    html = {path: menu + "".join(f"<p>{line}</p>" for line in lines) + end for path, lines in bodies.items()}
    assert texts(html) == {path: "\n\n".join(lines) for path, lines in bodies.items()}


def test_short_articles_in_large_templates(texts):
    menu = "".join(f"<p>A long entry of the menu, number {i}</p>" for i in range(40))
    bodies = {"a/1": "Rain is expected", "a/2": "Shops close early", "a/3": "Trains run again"}
    assert texts({path: f"{menu}<p>{body}</p>" for path, body in bodies.items()}) == bodies


def test_copies_in_many_batches(spark, texts):
    """Copies wait for a page to compare with, also over several batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        test_copies_are_passed_over(texts)
        same = {f"a/{i}": "<p>Menu</p><p>Only text</p>" for i in range(5)}
        assert texts(same) == dict.fromkeys(same, "Menu\n\nOnly text")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_shared_lines():
    assert shared_lines(list("abcbd"), list("xabdb")) in ({0, 1, 4}, {0, 1, 3}, {0, 3, 4})
    assert shared_lines([], ["a"]) == shared_lines(["a"], []) == set()
