"""Vector and address operators against brute force, with vectors and addresses that can't be used."""

import numpy as np
import pytest

from clicklake.llm import neighbours, urlrules, vectorcopies

SCHEMA = "vec_id long, embedding array<float>, label int, vector int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 24))
    x[100:140] = x[0] + 0.15 * rng.standard_normal((40, 24))
    x[200:210] = x[5]
    rows = [(i, v.astype(np.float32).tolist(), 0, 1) for i, v in enumerate(x)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [1.0] * 3, []]
    return spark.createDataFrame([*rows, *[(1000 + i, v, None, 1) for i, v in enumerate(odd)]], SCHEMA).repartition(4)


def usable(vectors):
    rows = sorted((r["vec_id"], r["embedding"]) for r in vectors.collect() if r["vec_id"] < 1000)
    return np.array([r[1] for r in rows], np.float64)


def test_vector_copies_match_brute_force(spark, vectors):
    x = usable(vectors)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(linked, root[None], len(x)).min(1))
    want = {i: (int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(x))} | {1000 + i: (0, 1000 + i, True) for i in range(6)}
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectorcopies.vector_copies(vectors).collect()}
    assert got == want and linked.sum() > 500
    assert vectorcopies.vector_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_chunks_find_the_same_links(vectors, monkeypatch):
    want = sorted(map(tuple, vectorcopies.vector_copies(vectors).collect()))
    monkeypatch.setattr(vectorcopies, "CHUNK", 40)
    assert sorted(map(tuple, vectorcopies.vector_copies(vectors).collect())) == want


@pytest.mark.parametrize("size", [10, 25])
def test_few_vectors_are_all_candidates(vectors, size):
    few = vectors.where(f"vec_id < {size}")
    found = neighbours.nearest(few, few).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(size), min(20, size - 1))


def test_neighbours_found_and_ranked(spark, vectors):
    x = usable(vectors)
    queries = vectors.where("vec_id % 20 = 0")
    found = {}
    for r in neighbours.nearest(vectors, queries).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 300, 20))
    hits = 0
    for q, ranks in found.items():
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(300), -score.round(9))) if i != q][:20]
        rows = [ranks[k] for k in range(1, 21)]
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0])) and q not in [r[0] for r in rows]
        assert all(s == pytest.approx(score[v]) for v, s in rows)
        hits += len({r[0] for r in rows} & set(order))
    assert hits / (20 * len(found)) >= 0.9
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), queries).count() == 0


def test_url_parts_and_set_rules(spark):
    urls = {
        "http://A.Example.net/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "x://b.org/fr/2#z": ("b.org", "/fr/2", "org/fr/", "allow"),
        "http://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
        "http://c.net?q=/": ("c.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    judged = spark.createDataFrame([], "url string, unwanted boolean")
    got = {r["page_id"]: tuple(r)[1:] for r in urlrules.judge_urls(pages, judged).collect()}
    assert got == dict(enumerate(urls.values()))


def test_mined_combinations_block(spark):
    """Made-up labels: the forum of one host is unwanted, either part alone is not."""
    rows = [(f"http://{h}.com/{s}/{i}", h == "a" and s == "forum") for h in "abc" for s in ("forum", "news", "shop") for i in range(40)]
    judged = spark.createDataFrame(rows, "url string, unwanted boolean")
    pages = spark.createDataFrame([(1, "http://a.com/forum/999"), (2, "http://a.com/news/1"), (3, "http://b.com/forum/1")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in urlrules.judge_urls(pages, judged).collect()} == {1: "block", 2: "allow", 3: "allow"}
