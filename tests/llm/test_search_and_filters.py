"""Exact search and the filter audit against plain models on small made-up rows."""

import re
from itertools import permutations

import numpy as np
import pytest

from launchlake.llm import exact_search, filter_audit


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, rank int").repartition(3)


def plain_top(queries, points, k):
    found = set()
    for q, a in queries.items():
        others = [(-sum(x * y for x, y in zip(a, b)), p) for p, b in points.items() if p != q and len(b) == len(a)]
        found |= {(q, place + 1, p, -lost) for place, (lost, p) in enumerate(sorted(others)[:k])}
    return found


@pytest.mark.parametrize("size", [0.3, 30, 1e5])
def test_top_lists_equal_sorting_all_rows(spark, size):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6)) * size
    vectors[50:200] = vectors[50]  # ties, more than a list holds
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)]
    rows += [(600, [0.0] * 6, 1), (601, [0.5, 1.0], 1), (602, [1.0, 0.25], 1), (604, [], 1), (40, None, 1), (41, rows[41][1], 2)]
    odd = [(700, None, 1), (710, [float("nan")] + [1.0] * 5, 1), (720, [None] + [1.0] * 5, 1), (730, [float("inf")] * 6, 1), (None, [1.0] * 6, 1)]
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v, _ in rows if v is not None}
    everything = table(spark, rows + odd)
    found = exact_search.top_k(everything.where("vec_id % 10 = 0 or vec_id = 601"), everything, k=5, block_rows=16)
    assert {tuple(r) for r in found.collect()} == plain_top({i: v for i, v in whole.items() if i % 10 == 0 or i == 601}, whole, 5)


def test_top_lists_of_few_rows_and_of_none(spark):
    few = table(spark, [(i, [float(i)], None) for i in range(4)])
    assert exact_search.top_k(few.where("vec_id = 2"), few).count() == 3
    assert exact_search.top_k(few.where("vec_id = 9"), few).count() == 0
    assert exact_search.top_k(few, few.where("vec_id = 9")).count() == 0
    with pytest.raises(Exception, match="64 bits"):
        exact_search.top_k(table(spark, [(1, [1e300], 1)]), few).collect()


def fails(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    found = "A" if len(words) < 200 else ""
    found += "B" if 100 * len(set(words)) < 50 * len(words) else ""
    found += "C" if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else ""
    return found + ("D" if re.search(r"[#$%&*|]", text) else "")


def plain_audit(docs, labels):
    first = {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    failed = [(doc, lang or "", fails(text or "") + "E" * (first[text or ""] < doc)) for doc, text, lang in docs]
    found = {}
    for part in {lang for _, lang, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order):
                rows = [(doc, bad) for doc, lang, bad in failed if lang == part]
                here = [doc for doc, bad in rows if name in bad and not set(order[:step]) & set(bad)]
                kept = sum(not set(order[: step + 1]) & set(bad) for _, bad in rows)
                again = sum(name in bad for _, bad in rows) - len(here)
                lost = [sum(labels.get(doc, (0, 0))[i] == 1 for doc in here) for i in (0, 1)]
                found[part, order, step + 1] = [kept, len(here), again, sum(bad == name for _, bad in rows), *lost]
    for (part, order, step), row in found.items():
        row.append(sum(r[1] for (p, o, s), r in found.items() if p == part and o[s - 1] == order[step - 1]))
    return found


def test_filter_audit_equals_running_every_order(spark):
    rng = np.random.default_rng(5)
    long = " ".join(f"w{i}" for i in range(210))
    texts = ["", None, " \t\x0b", "short", long, long.replace("w1", "W1"), "same " * 250, long + " 5 %", "A|B", long + " é", "SAME " * 250]
    docs = [(int(i), texts[rng.integers(len(texts))], [None, "", "en", "fr"][rng.integers(4)]) for i in rng.permutation(60)]
    labels = {i: (int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 60, 2)}
    df = spark.createDataFrame([(*d, 1, 2) for d in docs] + [(None, "x", "en", 1, 1)], "doc_id bigint, text string, lang string, mask int, hash int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, None, None), (99, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.audit_filters(df.repartition(4), marks).collect()}
    assert found == plain_audit(docs, labels)
    assert filter_audit.audit_filters(df.limit(0), marks).count() == 0
