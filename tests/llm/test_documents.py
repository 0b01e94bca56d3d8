"""Document operators against plain models on small made-up rows, odd ones included."""

import hashlib
import os
import random
from bisect import bisect_left, insort
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from launchlake.llm import line_dedup, mixing, packing, shingle_join, substrings, token_counts, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACE = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, shared lines, odd characters, one very long text."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = line(40)
    found = {0: None, 1: "", 2: "  \n", 3: "One", 4: "ONE ", 5: "aaaa" * 60, 6: "日本 語\n\nx", 7: line(20000)}
    for i in range(8, 60):
        found[i] = "\n".join(line(rng.randint(3, 30)) for _ in range(rng.randint(1, 6)))
    for i in range(60, 80):
        words = found[8 + i % 7].split(" ")
        words[rng.randrange(len(words))] = "edited"
        found[i] = " ".join(words)
    for i in range(80, 90):
        found[i] = f"{line(10)} {passage} {line(10)}\n Shared LINE of all \n{line(4)}"
    found[90] = found[9]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, score string").repartition(5)


def by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_similar_documents_form_the_components_of_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        run = min(5, len(words))
        sets[i] = {tuple(words[k : k + run]) for k in range(len(words) - run + 1)} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = by_id(shingle_join.link_similar(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), least[i]) for i in sets}
    assert len(set(least.values())) < len(least) - 10


def test_chains_of_edits_around_the_threshold_link_as_all_pairs_do(spark):
    """Made-up texts, each edited from an earlier one, so that many pairs just reach or just miss the threshold."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(400)}"
    texts = []
    for length in (12, 40, 90, 200):
        pool = [[word() for _ in range(length)]]
        for _ in range(30):
            edited = list(rng.choice(pool))
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                edited[rng.randrange(length)] = word()
            pool.append(edited)
        texts += [" ".join(words) for words in pool]
    sets = [{tuple(t.split()[k : k + 4]) for k in range(len(t.split()) - 3)} for t in texts]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(shingle_join.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 4, 85))
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_repeated_strings_are_removed_as_a_scan_of_all_windows_would(docs, texts):
    found, seen = by_id(substrings.remove_repeats(docs)), set()
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone = set()
        for start in range(len(text) - 99):
            window = text[start : start + 100]
            gone.update(range(start, start + 100)) if window in seen else seen.add(window)
        kept = bytes(c for k, c in enumerate(text) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), len(gone), spans)
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("min_docs", [2, 3])
def test_shared_lines_stay_in_their_first_document_only(docs, texts, min_docs):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(SPACE))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = by_id(line_dedup.drop_shared_lines(docs, min_docs=min_docs))
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < min_docs or min(holders[key(x)]) == i]
        r = found[i]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert r["score"] == "x"


def test_token_counts_of_texts_and_prefixes_equal_the_tokenizers(spark, docs, texts):
    library = Tokenizer.from_file(TOKENIZER)
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    found = by_id(token_counts.count_tokens(docs, TOKENIZER))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: size(t or "") for i, t in texts.items()}
    counter, rng = token_counts.PrefixCounts(TOKENIZER), random.Random(1)
    odd = ["  a  b \n c's don't 'r x!'s  ", "<|endoftext|> a<|endoftext|>", "a\x1c b \x85c", "x" * 150 + " é"]
    odd += ["".join(rng.choice(" \n'rsveat9é!\t") for _ in range(40)) for _ in range(40)]
    for text in odd:
        assert counter.counts(text) == [size(text[:i]) for i in range(1, len(text) + 1)]
        assert counter.total(text) == size(text)
    rows = token_counts.count_tokens(spark.createDataFrame([(1, odd[0])], "doc_id int, text string"), TOKENIZER, prefixes=True)
    cut = rows.select(token_counts.longest_prefix(rows["prefix_tokens"], 5)).first()[0]
    assert size(odd[0][:cut]) <= 5


def test_packed_pieces_fill_sequences_without_gaps_and_restore_the_documents(docs, texts):
    library = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(docs, TOKENIZER, capacity=128, keep_ids=True).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(pieces[r["doc_id"]]) and r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"]))
        pieces[r["doc_id"]] += r["ids"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    for found in places.values():
        ends = [0] + [a + n for a, n in sorted(found)]
        assert [a for a, _ in sorted(found)] == ends[:-1] and ends[-1] <= 128
    big = sum(r["length"] > 64 for r in rows)
    assert len(places) <= 1.05 * max(big, sum(r["length"] for r in rows) / 128) + 1


def test_the_pipeline_ends_in_token_ids(spark, docs, texts):
    library, found = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect():
        found[r["doc_id"]] += r["ids"]
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}


def test_plans_use_every_piece_once():
    rng = random.Random(2)
    counts = dict(Counter(min(1024, int(rng.expovariate(1 / 300)) + 1) for _ in range(20000)))
    plan, used = packing.plan_sequences(counts, 1024, steps=100), Counter()
    for best, times in plan:
        assert sum(n * k for n, k in best) <= 1024
        for n, k in best:
            used[n] += k * times
    assert used == counts
    sequences = sum(times for _, times in plan)
    assert sequences <= sum(times for _, times in packing.best_fit(counts, 1024)) == plain_best_fit(counts, 1024)
    assert sequences <= 1.001 * sum(n * k for n, k in counts.items()) / 1024 + 1


def plain_best_fit(counts, capacity):
    """Sequences needed when every piece, longest first, goes where least room remains."""
    rooms = []
    for n in sorted(counts, reverse=True):
        for _ in range(counts[n]):
            i = bisect_left(rooms, n)
            insort(rooms, (rooms.pop(i) if i < len(rooms) else capacity) - n)
    return len(rooms)


def test_mixture_meets_its_targets_and_takes_no_document_too_often(docs, texts):
    mixture = mixing.mix_sources(docs, block_words=200, shard_words=2000)
    found = by_id(mixture)
    assert found == by_id(mixing.mix_sources(docs, block_words=200, shard_words=2000))
    taken, largest = Counter(), Counter()
    for i, r in found.items():
        assert r["size"] == len((texts[i] or "").encode().split()) and len(r["copies"]) <= 3
        taken[r["source"]] += r["size"] * len(r["copies"])
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for r in found.values():
        assert abs(taken[r["source"]] - r["target"]) <= largest[r["source"]]
        # Whole rounds take every document, so a block that no shard gets would show here.
        assert len(r["copies"]) >= r["target"] // max(r["source_size"], 1)
    copies = sum(len(r["copies"]) for r in found.values())
    assert mixing.take_mixture(docs, mixture).count() == copies


def test_targets_stop_at_three_times_a_source():
    assert mixing.capped_targets([10, 90], [9, 1], 3) == [30, 70]
    assert mixing.capped_targets([0, 5], [1, 1], 3) == [0, 5]


def test_splitting_tree_deals_every_block_once():
    tree = mixing.SplittingTree([40, 7, 0], 5, seed=1)
    dealt = Counter((s, tree.shard(s, b)) for s, n in enumerate([40, 7, 0]) for b in range(n))
    assert tree.shard(1, 7) is None and tree.shard(2, 0) is None
    shards = Counter()
    for (_, shard), n in dealt.items():
        shards[shard] += n
    assert set(shards) == set(range(5)) and max(shards.values()) - min(shards.values()) <= 2


def test_toxicity_is_told_from_unseen_spellings(spark):
    """Made-up words; the marked ones stand for insults."""
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeionrst") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(60)]
        if i % 4 == 0:
            words[::20] = [f"blurgh{rng.choice('abcdefgh')}{rng.choice(['', 'ed', 'ing'])}" for _ in words[::20]]
        rows.append((i, " ".join(words), i % 4 == 0))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (None, "x")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 300] + [(5, 1), (None, 1), (7, None)], "doc_id int, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_on_sample(docs, labels)).where("doc_id is not null")
    found = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert sum((found[i] >= 0.7) == y for i, _, y in rows if i >= 300) >= 97
    assert all(0 <= found[i] < 0.7 for i in (900, 901))


def test_thirty_toxic_texts_are_enough_to_learn_from():
    """Made-up words; the marked ones stand for insults, each of which few texts hold."""
    rng = random.Random(6)
    plain = ["".join(rng.choice("aeionrst") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    insults = ["blurgh", "zwickly", "fumpkud", "gygvax"]

    def made(n, toxic):
        texts = [[rng.choice(plain) for _ in range(60)] for _ in range(n)]
        for i, words in enumerate(texts if toxic else []):
            words[7] = insults[i % 4]
        return [" ".join(words).encode() for words in texts]

    score = toxicity.train(made(250, False) + made(30, True), [0] * 250 + [1] * 30).scorer()
    assert sum(score(t) >= 0.7 for t in made(100, True)) >= 90
    assert sum(score(t) >= 0.7 for t in made(100, False)) <= 5


def test_labels_that_teach_nothing_give_a_warning():
    texts = [b"one two three"] * 20
    with pytest.warns(UserWarning, match="teach nothing"):
        assert toxicity.train(texts, [0, 1] * 10).scorer()(b"one") == 0.5
    with pytest.warns(UserWarning, match="teach nothing"):
        assert toxicity.train([*texts, b"four five"], [0] * 20 + [1]).scorer()(b"five") == 0.5


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (
        shingle_join.link_similar(none), substrings.remove_repeats(none), line_dedup.drop_shared_lines(none),
        token_counts.count_tokens(none, TOKENIZER), packing.pack_documents(none, TOKENIZER), mixing.mix_sources(none),
        toxicity.score_toxicity(none, toxicity.train_on_sample(none, none.selectExpr("doc_id", "1 toxic"))),
    ):
        assert result.count() == 0
