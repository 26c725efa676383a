"""Corpus operators against brute-force versions, on small made-up texts."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

from workforce_analytics.llm import bpe, decontamination, jobs, sentence_spans, simhash, toxicity

SCHEMA = "doc_id long, text string"


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema).repartition(3)


def prose(seed, n, vocabulary=300):
    """Made-up sentences of made-up words."""
    rng = random.Random(seed)
    words = [f"{'abcdefgh'[i % 8]}{'aeiou'[i % 5]}{i}x" for i in range(vocabulary)]
    out = []
    while len(out) < n:
        sentence = [rng.choice(words) for _ in range(rng.randint(3, 14))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:n])


# Fingerprints


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def components(ids, linked):
    """Least id reachable from each id, by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprints_and_groups_match_all_pairs(spark):
    base = prose(1, 400)
    near = [base.replace(w, "changed", 1) for w in base.split()[::40]]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "É é É é É")]
    rows += [(10 + i, t) for i, t in enumerate([base, base, *near])]
    rows += [(100 + i, prose(50 + i, 60)) for i in range(40)]
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(frame(spark, rows)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r["fingerprint"] for i, r in got.items()} == prints
    close = [(a, b) for a in prints for b in prints if a < b and bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= 4]
    assert {i: r["component_id"] for i, r in got.items()} == components(prints, close)


@pytest.mark.parametrize("bucket_limit", [1 << 15, 2])
def test_links_join_exactly_the_close_fingerprints(spark, bucket_limit):
    rng = np.random.default_rng(5)
    seeds = rng.integers(-(2**63), 2**63, 12)
    values = {int(s) for s in seeds}
    for s in seeds.tolist():
        for _ in range(6):
            for b in rng.integers(0, 64, rng.integers(1, 7)).tolist():
                s ^= 1 << b if b < 63 else -(1 << 63)
            values.add(s)
    nodes = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(v, k) for k, v in nodes.items()], "value long, node long")
    links = simhash.close_fingerprint_links(table, bucket_limit=bucket_limit).collect()
    close = [(a, b) for a in nodes for b in nodes if a < b and bin((nodes[a] ^ nodes[b]) & (2**64 - 1)).count("1") <= 4]
    assert components(nodes, [(r["node"], r["hub"]) for r in links]) == components(nodes, close)


# Repeated sentence spans


def test_later_copies_of_a_passage_go_and_the_first_stays(spark):
    passage = prose(7, 60)
    own = [prose(20 + i, 50) for i in range(4)]
    rows = [
        (1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}\n"), (3, own[3]), (4, passage),
        (5, None), (6, ""), (7, "No. Yes."), (8, f"{passage}\n{prose(99, 30)}\n{passage}"),
    ]
    got = {r["doc_id"]: r for r in sentence_spans.remove_repeated_spans(frame(spark, rows)).collect()}
    assert got[1]["text"] == rows[0][1] and got[1]["n_removed"] == 0
    assert got[2]["text"].strip() == own[2] and got[2]["n_words_removed"] == 60
    assert got[3]["text"] == own[3] and got[4]["text"] == ""
    assert (got[5]["text"], got[6]["text"], got[7]["text"]) == (None, "", "No. Yes.")
    assert got[8]["text"].strip() == prose(99, 30)


def test_spans_match_a_plain_search(spark):
    rng = random.Random(3)
    pool = [f"Tiny sentence number {i}. " for i in range(12)]
    rows = [(i, "".join(rng.choice(pool) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    seen, expected = set(), {}
    for i, text in rows:
        sentences = re.findall(r"[^.]*\. ", text)
        gone, new = set(), set()
        for k in range(len(sentences) - 2):
            run = tuple(sentences[k:k + 3])
            if run in seen or run in new:
                gone |= {k, k + 1, k + 2}
            new.add(run)
        seen |= new
        expected[i] = "".join(s for k, s in enumerate(sentences) if k not in gone)
    got = sentence_spans.remove_repeated_spans(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected


def test_short_repeats_stay_and_long_ones_go(spark):
    greeting, passage = "Hello all. How are you? Write soon. ", prose(7, 60)
    rows = [(i, f"{greeting}{prose(40 + i, 30)}\n{passage if i % 2 else ''}") for i in range(4)]
    got = sentence_spans.remove_repeated_spans(frame(spark, rows), least_words=jobs.PASSAGE_WORDS).collect()
    assert {r["doc_id"]: r["n_words_removed"] for r in got} == {0: 0, 1: 0, 2: 0, 3: 60}
    assert all(r["text"].startswith(greeting) for r in got)


def test_long_sentences_are_cut_alike_behind_any_lead_in():
    def words(seed, n):
        return prose(seed, n).replace(".", "").split()

    for seed in range(40):
        passage, spans = words(seed, 50), []
        for lead in range(16):
            text = " ".join([*words(1000 + 16 * seed + lead, 15)[:lead], *passage, *words(5000 + 16 * seed + lead, 20)])
            pieces = sentence_spans.split_sentences(text)
            assert "".join(pieces) == text and max(len(p.split()) for p in pieces) <= sentence_spans.SENTENCE_WORDS
            spans.append(set(sentence_spans.span_hashes(pieces).tolist()))
        assert all(spans[0] & other for other in spans[1:])


def test_sentences_join_back_to_the_text():
    for text in ["", "\n", " a", "A b.  C d!\n\nE?", "x " * 50, "一。二！三", "...", "\n\n a.\tb."]:
        assert "".join(sentence_spans.split_sentences(text)) == text


# Benchmark matches


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_matches_equal_a_plain_search(spark):
    items = [(1, prose(1, 25, 20)), (2, "The the THE the"), (10, "Short été item"), (3, None), (4, "... "), (5, prose(2, 10, 9)),
             (6, prose(1, 25, 20)), (7, "absentword " * 12)]
    rng = random.Random(8)
    rows = [(0, None), (1, ""), (2, "the the the the the short ÉTÉ item; short été item")]
    for i in range(3, 60):
        parts = [prose(100 + i, rng.randint(0, 40), 20)]
        for _ in range(rng.randint(0, 3)):
            words = (rng.choice(items)[1] or "").split()
            a = rng.randint(0, len(words))
            parts += [" ".join(words[a:a + rng.randint(5, 25)] if rng.random() < 0.5 else words), prose(i, rng.randint(0, 9), 20)]
        rows.append((i, " ".join(parts)))
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(item))
    expected = {}
    for i, text in rows:
        words, hit, found = plain_words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        expected[i] = (len(words), len(hit), sorted(found))
    got = decontamination.benchmark_matches(frame(spark, rows), frame(spark, items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got} == expected


def test_proximity_finds_reordered_words(spark):
    item = "red green blue cyan white black brown pink grey gold"
    rows = [(1, f"x {item} y"), (2, "a b green red blue cyan white black brown pink gold grey c"), (3, "red gold green")]
    docs, benchmark = frame(spark, rows), frame(spark, [(1, item)], "item_id long, text string")
    got = decontamination.benchmark_matches(docs, benchmark, slop=2).collect()
    assert {r["doc_id"]: (len(r["matches"]) > 0, len(r["near_matches"]) > 0) for r in got} == {
        1: (True, True), 2: (False, True), 3: (False, False)}


# Toxicity


def test_lexicon_learns_held_out_toxic_texts(spark):
    # "grubzen" and words that begin with "vlomp" stand for abusive words here.
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        words = prose(i, rng.randint(20, 200)).split()
        toxic = i % 6 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grubzen", "GRUBZEN!", "vlomp" + "abc"[rng.randrange(3)] * 3]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    held_out = {i for i in range(600) if i % 5 == 0}
    docs = frame(spark, rows)
    train = spark.createDataFrame([x for x in labels if x[0] not in held_out], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, train)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", toxicity.toxicity_score(lexicon).alias("score")).collect()}
    wrong = [i for i, toxic in labels if i in held_out and (scores[i] >= 0.5) != toxic]
    assert len(wrong) <= 2
    odd = frame(spark, [(1, None), (2, ""), (3, "you gru8zen, gruЬzen, grubz3n " * 3), (4, "fine words")])
    got = {r["doc_id"]: r["score"] for r in odd.select("doc_id", toxicity.toxicity_score(lexicon).alias("score")).collect()}
    assert got[3] >= 0.5 and max(got[1], got[2], got[4]) < 0.5


def test_lexicon_holds_every_term_with_evidence(spark):
    # 2,500 made-up words that only toxic texts hold.
    bad = " ".join(f"{a}{b}{c}" for a in ("grub", "vlom", "zark", "plix") for b in "abcdefghijklmnopqrstuvwxy" for c in "abcdefghijklmnopqrstuvwxy")
    rows = [(i, bad if i < 20 else prose(i, 30)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(200)], "doc_id long, toxic int")
    weights = toxicity.learn_lexicon(frame(spark, rows), labels).weights
    assert {f" {word} " for word in bad.split()} <= set(weights)


def test_capital_lookalikes_fold_like_small_ones():
    assert toxicity.fold("ТRАSН ΤRASH тraѕh") == " trash trash trash "


def test_text_weight_agrees_with_a_plain_search():
    # Terms and phrases are made up for the test.
    lexicon = toxicity.Lexicon({" trash ": 3.0, " tras": 1.0, " scum ": 2.0, " scumb": 0.5}, ("trash can", "the trash", "pond scum"))

    def places(text: str, part: str) -> list[tuple[int, int]]:
        return [(k, k + len(part)) for k in range(len(text)) if text.startswith(part, k)]

    def plain(text: str) -> float:
        excused = [span for phrase in lexicon.exceptions for span in places(text, f" {phrase} ")]
        return sum(
            weight for term, weight in lexicon.weights.items() for a, b in places(text, term)
            if not any(c <= a and b <= d for c, d in excused)
        ) / math.sqrt(max(len(text.split()), 1))

    found, rng = lexicon.automaton(), random.Random(5)
    words = ["the", "trash", "tr4sh", "can", "scum", "scumbag", "pond", "you", "trashy", "."]
    texts = ["", "You are tr4sh", "Put it in the trash can"] + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(300)]
    weights = [toxicity.text_weight(toxicity.fold(t), found) for t in texts]
    assert weights == pytest.approx([plain(toxicity.fold(t)) for t in texts])
    assert weights[1] > 0 == weights[2]


def test_exceptions_are_learned_from_clean_texts(spark):
    # "grubzen" stands for an abusive word that is harmless in front of "bucket".
    def text(i: int) -> str:
        words = prose(i, 40).split()
        for _ in range(3 * (i % 5 == 0)):
            words.insert(rng.randrange(len(words)), "grubzen")
        return " ".join(words) + (" grubzen bucket" if i % 25 == 1 else "")

    rng = random.Random(2)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(frame(spark, [(i, text(i)) for i in range(600)]), labels)
    assert " grubzen " in lexicon.weights and "grubzen bucket" in lexicon.exceptions
    new = frame(spark, [(1, "A grubzen bucket and a Grubzen-Bucket stood here"), (2, "You grubzen, you grubzen")])
    scores = {r["doc_id"]: r["score"] for r in new.select("doc_id", toxicity.toxicity_score(lexicon).alias("score")).collect()}
    assert scores[1] < 0.5 <= scores[2]


def test_without_labels_nothing_is_toxic(spark):
    docs = frame(spark, [(1, "some text"), (None, "x")])
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r["score"] < 0.5 for r in docs.select("doc_id", toxicity.toxicity_score(lexicon).alias("score")).collect())


# Byte-level BPE


@pytest.fixture(scope="module")
def encoder():
    return bpe.ByteEncoder(bpe.read_ranks(jobs.tokenizer_ranks()))


def test_encoding_equals_the_tokenizer_library(spark, encoder):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    texts = [None, "", " ", "a" * 3000, "it's  \n\n 12,000 naïve façades!!", "日本語のテキスト。🙂🙂", "<|endoftext|>\r\n\t x", prose(4, 500)]
    rows = frame(spark, list(enumerate(texts)))
    encoded = bpe.decode_ids(bpe.encode_texts(rows, jobs.tokenizer_ranks()), jobs.tokenizer_ranks()).collect()
    assert {r["doc_id"]: r["ids"] for r in encoded} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: bytes(r["data"]).decode() for r in encoded} == {i: t or "" for i, t in enumerate(texts)}


def test_appends_and_edits_reuse_stored_prefixes(encoder):
    rng = random.Random(2)
    for _ in range(200):
        data = bytes(rng.choice(b"then ation of \xc3\xa9") for _ in range(40))
        last = encoder.extend([], data)
        longer = data + b"ing there"
        assert encoder.follow(encoder.extend(last, longer, len(data))) == encoder.encode(longer)
        at = rng.randrange(40)
        edited = data[:at] + b"Q" + data[at + 1:]
        assert encoder.follow(encoder.extend(last, edited, at)) == encoder.encode(edited)


def test_rank_file_reading(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % r for r, t in enumerate([b"a", b"b", b"ab"])))
    assert bpe.ByteEncoder(bpe.read_ranks(os.fspath(path))).encode(b"abba") == [2, 1, 0]


# The whole pipeline


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    import corpus_pipeline

    passage, leak = prose(70, 60), prose(71, 30)
    rows = [(i, prose(i, 80), "en", "extra") for i in range(20)]
    rows += [(20, rows[3][1], "en", None), (21, None, None, None), (22, prose(1000, 40) + "\n" + passage, "en", "x"),
             (23, prose(1001, 40) + "\n" + passage, "en", "x"), (24, f"{prose(1002, 30)} {leak}", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, repeated string")
    docs.selectExpr("*", "length(text) AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = kept
    left = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(left) == [*range(20), 21, 22, 23]
    assert left[23]["text"].strip() == prose(1001, 40) and left[23]["n_chars"] == len(left[23]["text"])
    assert left[22]["text"] == rows[22][1] and left[21]["text"] is None
    done = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(done) == sorted(left) and done[21]["n_tokens"] == 0
