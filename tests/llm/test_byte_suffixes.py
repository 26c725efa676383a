"""Removal of strings held by earlier documents, against a plain search."""

from __future__ import annotations

import random

from workforce_analytics.llm import byte_suffixes


def plain_removal(rows):
    """Bytes left and number of removed runs of each text, judged string by string."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(i, first.get(data[k:k + 50], i))
    out = {}
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone |= set(range(k, k + 50))
        out[i] = (bytes(b for k, b in enumerate(data) if k not in gone), sum(k - 1 not in gone for k in gone))
    return out


def test_removal_matches_a_plain_search(spark):
    rng = random.Random(11)
    passages = ["".join(rng.choices("abcdé fgh", k=rng.randint(30, 300))) for _ in range(12)]
    passages += ["a" * 200, "xy" * 90, "a" * 51 + "b" + "a" * 60]
    rows = [(900, None), (901, ""), (902, "x" * 49), (903, "é" * 40), (904, "é" * 40)]
    for i in range(120):
        text = ""
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            text += p if rng.random() < 0.4 else p[a:a + rng.randint(20, 120)]
            text += "".join(rng.choices("ijkl", k=rng.choice([0, 1, 3, 60])))
        rows.append((i * 37 % 811, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in byte_suffixes.remove_earlier_strings(docs).collect()}
    assert {i: (bytes(r["kept"]), len(r["removed"])) for i, r in got.items()} == plain_removal(rows)
    assert all(r["n_bytes"] == len(r["kept"]) + sum(x["length"] for x in r["removed"]) for r in got.values())


def test_empty_table_and_missing_ids(spark):
    text = "the same long text in two rows, one of which has no id at all"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert {bytes(r["kept"]).decode() for r in byte_suffixes.remove_earlier_strings(docs).collect()} == {text}
    assert byte_suffixes.remove_earlier_strings(docs.limit(0)).collect() == []
