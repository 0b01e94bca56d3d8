"""The corpus pipeline as a whole and stage by stage, on made-up documents."""

import pytest

import corpus_pipeline

# Columns whose names the operators use themselves; the pipeline must hand them through.
EXTRA = ("copies", "_copy", "_lines", "n_lines", "score", "_doc", "place", "a.b")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with exact and near copies, a shared line, toxic words (made-up ones), and empty texts."""
    words = lambda i, n: " ".join(f"w{(i * 31 + k * k) % 997}" for k in range(n))
    texts = {i: f"Shared by many documents.\n{words(i, 60)}." for i in range(40)}
    texts |= {40: texts[3], 41: texts[5] + " one more", 42: None, 43: "", 44: " \n "}
    texts |= {i: f"{words(i, 30)} grumbleck snarfing {words(i + 9, 30)}" for i in range(50, 75)}
    rows = [(i, text, "en", f"s{i % 3}" if i % 7 else None, len(text or ""), *[i] * len(EXTRA)) for i, text in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{c}` int" for c in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i >= 50)) for i in texts], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    wanted, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        rows = docs.collect()
        docs = spark.createDataFrame(rows, docs.schema)
        assert docs.columns == wanted
        assert all(r[c] == r["doc_id"] for r in rows for c in EXTRA)
        kept[name] = {r["doc_id"]: r["text"] for r in rows}
    assert set(range(45)) <= set(kept["toxicity"]) and len(set(kept["toxicity"]) & set(range(50, 75))) <= 3
    assert [i for i, text in kept["shared lines"].items() if text and "Shared by" in text] == [0]
    assert kept["shared lines"][40] == ""  # an exact copy has no line of its own
    assert 41 not in kept["near duplicates"] and {0, 3, 5, 42, 43, 44} <= set(kept["near duplicates"])
    assert set(kept["source mixture"]) <= set(kept["near duplicates"])


def test_the_pipeline_packs_what_is_left(spark, folder, tmp_path):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and all(len(r["ids"]) == r["length"] <= 1024 for r in packed)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
