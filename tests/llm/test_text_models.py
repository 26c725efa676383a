"""Edit-aware token counts, spot signatures and passage attention, on made-up texts."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from workforce_analytics.llm import bpe, jobs, passage_attention, spot_signatures, token_counts


@pytest.fixture(scope="module")
def counts():
    return token_counts.PieceCounts(bpe.read_ranks(jobs.tokenizer_ranks()))


def test_trees_follow_random_edits(counts):
    rng = random.Random(4)
    scraps = ["it's", " the", "  ", "\n\n\n", " été", "12", "'", "'r", "e ", "!?", "a", " \t x", "好的", "🙂", "word " * 40, ""]
    for _ in range(150):
        text = "".join(rng.choice(scraps) for _ in range(rng.randint(0, 120)))
        tree = token_counts.TokenTree.build(text, counts)
        assert tree.tokens[1] == len(counts.encode(text)) and tree.chars[1] == len(text)
        for _ in range(12):
            start, removed = rng.randint(-2, len(text) + 2), rng.choice([0, 0, 1, 2, 5, 60])
            inserted = "".join(rng.choice(scraps) for _ in range(rng.randint(0, 3)))
            at = min(max(start, 0), len(text))
            expected = text[:at] + inserted + text[at + removed:]
            text, _ = tree.edit(text, start, removed, inserted, counts)
            assert text == expected
            assert tree.tokens[1] == len(counts.encode(text)) and tree.chars[1] == len(text)


def test_an_edit_reads_a_small_part_of_a_long_text(counts):
    text = "Some words, again and again. " * 5000
    tree = token_counts.TokenTree.build(text, counts)
    assert tree.edit(text, 70_000, 3, "other", counts)[1] < 1000


def test_tree_and_edit_columns(spark):
    ranks = jobs.tokenizer_ranks()
    rows = [(1, "Plain text here.", [(0, 5, "Some"), (99, 0, " End")]), (2, None, [(0, 0, "new")]), (3, "", None), (4, "x", [(None, None, None)])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDIT_TYPE}")
    kept = docs.withColumn("tree", token_counts.token_tree(spark, ranks))
    got = kept.select("doc_id", token_counts.apply_edits(spark, ranks, "text", "tree", "edits").alias("new")).select("doc_id", "new.*")
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: "Some text here. End", 2: "new", 3: "", 4: "x"}


def plain_signatures(text):
    words = re.findall(r"\w+", (text or "").lower())
    found = set()
    for k, anchor in enumerate(["", *words]):
        before = words[max(k - 1 - spot_signatures.ANCHOR_REACH, 0):max(k - 1, 0)]
        if not anchor or anchor in spot_signatures.ANCHORS or spot_signatures.ANCHORS.isdisjoint(before):
            chain = [w for w in words[k:] if w not in spot_signatures.ANCHORS][:2]
            found |= {(anchor, *chain)} if chain else set()
    return found or ({tuple(words)} if words else set())


def test_signature_likeness_is_the_jaccard_index(spark):
    rng = random.Random(6)
    words = ["the", "of", "und", "la", *[f"w{i}" for i in range(12)]]
    texts = [None, "", "...", "word", "the", *[" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]]
    pairs = [(i, a, rng.choice([a, rng.choice(texts)])) for i, a in enumerate(texts)]
    got = spark.createDataFrame(pairs, "doc_id long, text string, other string").select(
        "doc_id", spot_signatures.compare_texts("text", "other").alias("found")).select("doc_id", "found.*").collect()
    for row in got:
        _, a, b = pairs[row["doc_id"]]
        x, y = plain_signatures(a), plain_signatures(b)
        if x and y and (x | y) - {("the",), ("la",), ("of",), ("und",)}:
            assert row["likeness"][0] == pytest.approx(len(x & y) / len(x | y))
            assert (row["fingerprints"][0] == row["fingerprints"][1]) == (x == y)
        if a == b:
            assert row["likeness"][0] == 1 and row["fingerprints"][0] == row["fingerprints"][1]


def test_texts_without_common_words_are_told_apart():
    hashes = spot_signatures.WordHashes()
    # Made-up word lists that share their first two words.
    for start, word in (("alpha beta", "w{}"), ("один два", "слово{}")):
        texts = [" ".join([start, *[word.format(100 * k + i) for i in range(n)]]) for k, n in enumerate((1, 1, 3, 60, 60))]
        found = [spot_signatures.signatures(t, hashes) for t in texts]
        assert len({spot_signatures.fingerprint(f) for f in found}) == len(texts)
        assert spot_signatures.likeness(found[3], found[4]) < 0.1


def test_likeness_of_sets_of_unlike_length_is_exact():
    a, b = np.arange(3, dtype=np.uint64), np.arange(3000, dtype=np.uint64)
    assert spot_signatures.likeness(a, b) == 0.001


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_near_copies_equal_a_comparison_of_all_pairs(spark, least):
    # Made-up texts, each with copies that differ in a few words or lengths.
    rng = random.Random(12)
    texts = [None, "", "one", "one"]
    for _ in range(25):
        words = [rng.choice(["the", "of", "und", *[f"w{i}" for i in range(40)]]) for _ in range(rng.randint(1, 90))]
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(words))
            words = [w if rng.random() < 0.97 else "new" for w in words][rng.randint(0, 3):]
    rows = [*enumerate(texts), (None, texts[-1])]
    members, links = spot_signatures.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), least)
    hashes = spot_signatures.WordHashes()
    sets = {spot_signatures.fingerprint(s): s for s in (spot_signatures.signatures(t, hashes) for t in texts)}
    assert {r["doc_id"]: r["fingerprint"] for r in members.collect()} == {
        i: spot_signatures.fingerprint(spot_signatures.signatures(t, hashes)) for i, t in enumerate(texts)}
    expected = {}
    for a, b in itertools.combinations(sets, 2):
        if (value := spot_signatures.likeness(sets[a], sets[b])) >= least:
            expected[frozenset((a, b))] = pytest.approx(value)
    found = links.collect()
    assert len(found) == len(expected) > 10
    assert {frozenset((r["fingerprint"], r["other"])): r["likeness"] for r in found} == expected


def test_attention_finds_the_bad_passage(spark):
    # Good texts are made-up words; bad ones have one passage of shouting among them.
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 600))]
        if i % 4 == 0:
            at = rng.randrange(len(words))
            words[at:at + 60] = ["BUY!!"] * 60
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    train = spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, quality int")
    model = passage_attention.learn_quality(docs, train)
    scored = {r[0]: r[1] for r in docs.select("doc_id", passage_attention.quality_score(model)).collect()}
    assert sum((scored[i] >= 0.7) == q for i, q in labels if i % 5 == 0) >= 76
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "doc_id long, text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(passage_attention.quality_score(model)).collect())


def test_passages_keep_their_size_in_long_texts():
    bad = "zz " * passage_attention.PASSAGE_WORDS
    plain = "some plain words " * passage_attention.PASSAGE_WORDS
    short, long = (passage_attention.encode_passages(plain * n + bad + plain * n) for n in (1, 200))
    assert len(long) == 1201 and (long[600] == short[3]).all()


def test_attention_fits_a_few_documents():
    rng = np.random.default_rng(3)
    bags = [rng.random((n, passage_attention.FEATURES), dtype=np.float32) for n in (1, 4, 2, 7)]
    labels = np.array([0.0, 1.0, 1.0, 0.0])
    model = passage_attention.fit_attention(bags, labels, epochs=150)
    assert np.abs(model.score(bags) - labels).max() < 0.1


def test_scores_without_labels_are_one_half(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = passage_attention.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(passage_attention.quality_score(model)).first()[0] == 0.5
