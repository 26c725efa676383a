"""Secret scan, filter audit and fill-in-the-middle texts against plain versions.

All texts, tokens and keys below are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string
from collections import Counter
from itertools import permutations
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from workforce_analytics.llm import fill_in_middle, filter_audit, jobs, secret_scan, term_matrix

SCHEMA = "doc_id long, text string, lang string"
WORDS = "the of and river stone over under light paper Winter morning ÉTÉ straße".split()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def stored(spark, rows, folder, labels=()):
    """Two tables with a column that no job knows, as a job finds them."""
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("other")).withColumn("words", F.lit(1))
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


# Filters


def plain_fails(rows):
    out = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        out.append((doc_id, lang, fails + "E" * earlier))
    return out


def plain_report(fails, labels):
    rows, shares = {}, Counter()
    for part in {lang or "" for _, lang, _ in fails}:
        docs = [(i, f) for i, lang, f in fails if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                failing = sum(letter in f for _, f in docs)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1))
                rows[part, order, step] = [
                    len(left), len(gone), failing - len(gone), sum(f == letter for _, f in docs), good, toxic]
                shares[part, letter] += len(gone)
    return {(*key, *value, shares[key[0], key[1][key[2] - 1]]) for key, value in rows.items()}


@pytest.fixture
def audited():
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.choice([5, 99, 100, 130])), rng.choice(["en", "de", None, ""])) for i in range(60)]
    unique = " ".join(f"w{i}" for i in range(120))
    rows += [(100 + i, unique, "en") for i in range(5)] + [(200, unique.upper(), "en"), (201, unique + " |", "fr")]
    rows += [(300, None, None), (301, "", "en"), (302, " \t\n", "en"), (303, "a\x0bb\x0cc\x1cd e", "en")]
    # A repeated row, a repeated id with another text, and rows without an id.
    return rows + [(100, unique, "en"), (100, "other text", "en"), (None, unique, "en"), (None, None, None)]


def test_filter_report_matches_plain_runs_of_all_orders(spark, tmp_path, audited):
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 303, 3)}
    folder = stored(spark, audited, tmp_path, [(i, *v) for i, v in labels.items()])
    docs = jobs.read_table(spark, folder, "documents")
    failed = [tuple(r) for r in filter_audit.failed_filters(docs).collect()]
    assert Counter(failed) == Counter(plain_fails(audited))
    report = [tuple(r) for r in jobs.filter_interactions(spark, folder).collect()]
    assert len(report) == len(set(report)) and set(report) == plain_report(failed, labels)


def test_document_terms_hold_every_word_count(spark, monkeypatch, audited):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 500)
    docs = spark.createDataFrame(audited, SCHEMA).repartition(2)
    matrix, dictionary = term_matrix.document_terms(docs, F.col("doc_id"))
    words = {r["word_id"]: r["word"] for r in dictionary.collect()}
    assert len(words) == dictionary.count() == len(set(words.values()))
    shards, got = matrix.collect(), []
    assert len(shards) > 10
    for s in shards:
        for i, doc_id in enumerate(s["rows"]):
            entries = slice(s["starts"][i], s["starts"][i + 1])
            got.append((doc_id, dict(zip(map(words.get, s["word_ids"][entries]), s["counts"][entries]))))
    want = [(i, dict(Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")))) for i, t, _ in audited]
    assert Counter((i, frozenset(c.items())) for i, c in got) == Counter((i, frozenset(c.items())) for i, c in want)


def test_stored_shards_lie_in_small_row_groups(spark, monkeypatch, audited):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 500)
    docs = spark.createDataFrame(audited, SCHEMA).coalesce(1)
    matrix, _ = term_matrix.document_terms(docs, F.col("doc_id"))
    files = [pq.ParquetFile(urlparse(f).path).metadata for f in matrix.inputFiles() if "/shards/" in f]
    sizes = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(sizes) > 10 and max(sizes) <= term_matrix.SHARDS_PER_ROW_GROUP


def test_stored_words_are_compact(spark, audited):
    docs = spark.createDataFrame(audited, SCHEMA).coalesce(1).select("text", F.col("doc_id").alias("row"))
    shard = term_matrix.coded_shards(docs, 8).first()
    words = {w for _, text, _ in audited for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")}
    assert len(shard["words"]) == 8 and sorted(" ".join(filter(None, shard["words"])).split(" ")) == sorted(words)
    matrix, _ = term_matrix.document_terms(docs, F.col("row"))
    stored = [pq.ParquetFile(urlparse(f).path).metadata for f in matrix.inputFiles()]
    codecs = {m.row_group(g).column(c).compression for m in stored for g in range(m.num_row_groups) for c in range(m.num_columns)}
    assert codecs == {"ZSTD"}


# Secrets


def plain_known(text):
    found = []
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text, re.I | re.A):
        if len(m[1]) >= 6:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    for n, (kind, pattern, least) in enumerate([("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)], 1):
        found += [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return ",".join(s for _, _, s in sorted(found))


def test_known_secrets_match_the_plain_patterns(spark, tmp_path):
    rng = random.Random(8)
    pieces = ["token", "TOKEN", "api_key", "apikey", "ſecret", "passKey", "password", ":", "=", " ", '"', "'", "AKIA", "é𝄞",
              "abc123", "0123456789abcdef0123", "XYZ7", "short", "\n", "-_.", "deadbeef"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))), "en") for i in range(400)]
    rows += [(900, None, None), (901, "token: token: abcdefgh", "en"), (901, "token: token: abcdefgh", "en"), (None, "secret=abcdef", "en")]
    got = jobs.secrets_found(spark, stored(spark, rows, tmp_path)).collect()
    want = Counter((i, sha(plain_known(t or ""))) for i, t, _ in rows)
    assert Counter((r["doc_id"], r["base_sha256"]) for r in got) == want
    for r in got:
        known = [s.split(":")[0] for s in r["spans"].split(",") if s and not s.startswith("random")]
        assert [known.count(k) for k in ("assign", "access", "hex")] == [r["n_assign"], r["n_access"], r["n_hex"]]


def test_random_strings_are_found_and_ordinary_ones_left(spark):
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits + "+/"
    rows, planted = [], {}
    for i in range(3000):
        text = prose(rng, 60)
        if i % 20 == 0:
            planted[i] = (len(text) + 1, len(text) + 41)
            text += " " + "".join(rng.choice(alphabet) for _ in range(40)) + " end"
        elif i % 20 == 1:
            text += " " + "_".join(w for w in ["river", "stone", "morning", "paper", "winter"]) + " averyverylongordinaryidentifierhere"
        elif i % 20 == 2:
            text += " ---------------------------------- " + base64.b64encode(prose(rng, 6).encode()).decode()
        rows.append((i, text, "en"))
    found = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    hits = {i for i, spans in found.items() if spans}
    assert len(hits & set(planted)) >= 0.9 * len(planted)
    assert len(hits - set(planted)) <= 0.05 * len(planted)
    assert all(tuple(found[i][0])[1:] == planted[i] for i in hits & set(planted))


def test_randomness_tests_are_level_on_random_strings():
    rng = np.random.default_rng(1)
    for size, n in [(16, 32), (32, 40), (64, 64), (64, 400)]:
        p = np.array([secret_scan.randomness_tests(rng.integers(0, size, n), size) for _ in range(2000)])
        assert np.all(np.abs((p < 0.05).mean(axis=0) - 0.05) < 0.03)
        assert secret_scan.randomness_tests(np.arange(n) % size, size)[2] < 1e-3


# Fill-in-the-middle


def plain_arranged(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or doc_id is None or any(s in text for s in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, sha(text), sha(text)
    digest = sha(f"7:{doc_id}")
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), sha(out), sha(text)


def test_middles_move_and_come_back(spark, tmp_path):
    rng = random.Random(2)
    pieces = ["line\n", "\n", "\r\n", "é𝄞", "<", "P>", "<S", ">", "word ", "<M>", "\x00"]
    rows = [(i - 5, "".join(rng.choice(pieces[:9 if i % 9 else None]) for _ in range(i % 30)), "en") for i in range(300)]
    rows += [(500, None, None), (501, "a long line " * 50_000, "en"), (None, "one\ntwo\n", "en"), (7, "same id\n\n", "en")]
    got = Counter(tuple(r) for r in jobs.middles_moved(spark, stored(spark, rows, tmp_path)).collect())
    assert got == Counter((i, *plain_arranged(i, t)) for i, t, _ in rows)
    assert {"plain", "psm", "spm"} == {r[2] for r in got}


def test_pieces_cut_anywhere_spell_the_same_text():
    text = "añb\nc\n".encode()
    for i in range(len(text) + 1):
        for j in range(len(text) + 1):
            before, after = fill_in_middle.cut([fill_in_middle.Piece(0, 0, len(text))], i)
            first, second = fill_in_middle.cut(before + after, j)
            assert fill_in_middle.written(first, text) == text[:j] and fill_in_middle.written(second, text) == text[j:]
            assert fill_in_middle.digest(first + second, text) == hashlib.sha256(text).hexdigest()


def test_empty_tables(spark, tmp_path):
    folder = stored(spark, [], tmp_path)
    for job in (jobs.filter_interactions, jobs.secrets_found, jobs.middles_moved):
        assert job(spark, folder).collect() == []
