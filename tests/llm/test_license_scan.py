"""Licence notices against planted ones, and the size bounds against all comparisons."""

from __future__ import annotations

import random

from workforce_analytics.llm import license_scan


def test_planted_notices_are_found_and_prose_is_not(spark):
    prose = "Some words about the weather. The license of poets, under review! More words here"
    rows = [(k, f"{prose}.\n{text}\n{prose}") for k, (_, text) in enumerate(license_scan.TEMPLATES)]
    rows += [(100, prose), (101, None), (102, ""), (103, "RELEASED under   the MIT license"), (104, "x " * 5000)]
    got = {r["doc_id"]: {n["license"] for n in r["notices"]} for r in
           license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, (name, _) in enumerate(license_scan.TEMPLATES):
        assert got[k] == {name}
    assert got[103] == {"MIT"} and not (got[100] | got[101] | got[102] | got[104])


def test_size_bounds_lose_no_match():
    rng, known = random.Random(1), license_scan.Templates()
    for _, text in license_scan.TEMPLATES * 20:
        words = text.split()
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["extra", "word"]))
        run = " ".join(words[rng.randint(0, 2):])
        grams = license_scan.word_bigrams(run)
        exact = max(2 * (grams & t).total() / (grams.total() + n) for _, t, n, *_ in known.all)
        found = known.best(run)
        assert (found[0] if found else 0) == (exact if exact >= known.least else 0)


def test_full_texts_and_headers_are_found_inside_longer_documents():
    known = license_scan.Templates()
    prose = "Some words about the weather. More words here, and nothing else. " * 40
    for name, text in license_scan.ALL_TEMPLATES:
        found = known.scan(f"{prose}\nCopyright (c) 2020 A. Writer\n\n{text}\n\n{prose}")
        assert [n["license"] for n in found] == [name]
        assert len(found[0]["notice"].split()) > 0.9 * len(text.split())
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0",
            "EPL-2.0", "MPL-2.0", "Unlicense"} <= {name for name, _ in license_scan.FULL_TEXTS}


def test_neighbouring_notices_are_told_apart():
    texts = dict(license_scan.FULL_TEXTS)
    found = license_scan.Templates().scan("\n\n".join([texts["MIT"], "Released under the MIT License.", texts["ISC"], texts["MIT"]]))
    assert [n["license"] for n in found] == ["MIT", "MIT", "ISC", "MIT"]
