"""Archives and vector operators against plain models on small made-up rows."""

import hashlib

import numpy as np
import pytest

from launchlake.llm import graph_search, neighbors, warc


def test_archives_give_back_every_page(spark, scratch):
    copy = "<p>" + "same " * 30 + "</p>"
    inner = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nb\r\n\r\n"
    pages = [(3, "u3", copy), (1, "u\r\n1", copy), (2, None, copy), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (7, "u", inner + "é" * 90), (8, "u", "x\r\n")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    warc.write_archives(df, f"{scratch}/warc")
    records = warc.read_archives(spark, f"{scratch}/warc", payloads=True)
    found = {}
    for r in warc.assemble_captures(records).select("*", warc.field(records_column("metadata"), "page-id").alias("page")).collect():
        assert r["request"]["type"] == "request"
        found[int(r["page"])] = r["response"]
    assert set(found) == {p for p, _, _ in pages}
    for page, _, html in pages:
        payload, r = (html or "").encode(), found[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r["type"] == ("revisit" if page in (2, 3) else "response")
        assert bytes(r["payload"]) == (b"" if page in (2, 3) else payload)
    assert found[2]["refers_to"] == found[3]["refers_to"] == found[1]["record_id"]


def records_column(name):
    from pyspark.sql import functions as F

    return F.col(name)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: near copies, one label apart, and odd rows."""
    rng = np.random.default_rng(8)
    found = rng.normal(size=(600, 32))
    found[100:160] = found[100] + 0.08 * rng.normal(size=(60, 32))
    found[200] = found[201] * 7
    return found


def table(spark, vectors):
    rows = [(i, v.tolist(), None if i == 110 else i % 2 if i >= 200 else 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] + [1.0] * 31, 1), (903, [None] + [1.0] * 31, 1), (904, [], 1), (5, vectors[5].tolist(), 1)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")


def test_near_vectors_link_as_all_pairs_would(spark, vectors):
    label = np.array([i % 2 if i >= 200 else 1 for i in range(len(vectors))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    near[110], near[:, 110] = False, False
    np.fill_diagonal(near, False)
    least = np.arange(len(vectors))
    for _ in range(20):
        least = np.minimum(least, np.where(near, least, len(least)).min(1))
    for tile in (4096, 16):
        found = {r["vec_id"]: r for r in neighbors.link_near_vectors(table(spark, vectors), tile_rows=tile).collect()}
        assert len(found) == 605
        for i in range(len(vectors)):
            assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum(), least[i])
        assert all(found[i]["n_links"] == 0 for i in range(900, 905))


def test_graph_search_finds_the_nearest(spark, vectors):
    rows = table(spark, vectors)
    index = graph_search.build_index(rows, shard_rows=200)
    found = {}
    for r in graph_search.search_index(index, rows.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for i, near in found.items():
        products = vectors @ vectors[i]
        products[i] = -np.inf
        assert len(near) == 10 and all(abs(products[v] - s) < 1e-9 for v, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        hits += len({v for v, _ in near} & set(np.argsort(-products)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_empty_tables_give_empty_results(spark, vectors, scratch):
    none = table(spark, vectors).limit(0)
    assert neighbors.link_near_vectors(none).count() == 0
    assert graph_search.search_index(graph_search.build_index(none), none).count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/none")
    assert warc.assemble_captures(warc.read_archives(spark, f"{scratch}/none")).count() == 0
