"""Secrets in texts: known forms, and strings that look random.

Known forms (assigned passwords and tokens, access keys, long hexadecimal
strings) are found by pattern.  Other long strings pass a battery of tests
against a uniform draw from the alphabet of the encoding they seem to be in:
chi-squared of the symbol counts, runs above and below the alphabet's middle, and
correlation of neighbouring symbols.

Short strings can look random by chance.  So ordinary text of every document,
written in the symbols of the same encoding and cut to the same length, is tested as well.
The share of it that looks at least as random is a string's p-value, and the
Benjamini-Hochberg rule over all strings of the corpus keeps the expected share of
false finds below ``FALSE_SHARE``.  Text in base64 passes such tests too
easily, so strings that decode to readable text are left out beforehand.
"""

from __future__ import annotations

import base64
import codecs
import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_analytics.session import fresh_work_dir

# Kind, pattern, and the group that needs so many characters.
KNOWN_FORMS = [
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
RANDOM_KIND = "random"

# Strings that are tested, and the least length of each length class.
STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
LENGTHS = (20, 28, 40, 64, 96)
# Symbols of each encoding in the order of their values; the smallest that holds a string is taken for its own.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# Evidence against randomness is counted in steps of half a natural logarithm, up to this many.
STEPS = 400
FALSE_SHARE = 0.01

SPANS = "array<struct<kind: string, start: int, end: int>>"
SCANNED = f"known {SPANS}, strings array<struct<start: int, end: int, cell: int>>, ordinary array<int>"


def symbols(string: str) -> tuple[str, np.ndarray]:
    """The encoding that a string seems to be in, and the values of its symbols."""
    body = string.rstrip("=").replace("-", "+").replace("_", "/")
    for name, alphabet in ENCODINGS.items():
        own = body.lower() if name == "hex" and (body.islower() or body.isupper() or body.isdigit()) else body
        if set(own) <= set(alphabet):
            break
    values = np.zeros(128, np.int64)
    values[np.frombuffer(alphabet.encode(), np.uint8)] = np.arange(len(alphabet))
    return name, values[np.frombuffer(own.encode(), np.uint8)]


def hides_text(string: str) -> bool:
    """Whether a string is base64 for readable UTF-8 text."""
    body = string.rstrip("=").replace("-", "+").replace("_", "/")
    data = base64.b64decode(body[:len(body) // 4 * 4])
    try:
        # The last character may be cut short.
        text = codecs.getincrementaldecoder("utf-8")().decode(data)
    except UnicodeDecodeError:
        return False
    return "".join(text.split()).isprintable()


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness_tests(values: np.ndarray, size: int) -> tuple[float, float, float]:
    """p-values of a uniform draw from ``size`` symbols: symbol counts, runs, correlation of neighbours."""
    n, free = len(values), size - 1
    spread = size / n * float((np.bincount(values, minlength=size) ** 2).sum()) - n
    # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
    z = ((max(spread, 0) / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    high = values >= size / 2
    changes = int(np.count_nonzero(high[1:] != high[:-1]))
    centred = (values - free / 2) / math.sqrt((size * size - 1) / 12)
    together = float((centred[1:] * centred[:-1]).sum())
    root = math.sqrt(n - 1)
    return math.erfc(z / math.sqrt(2)) / 2, _two_sided((2 * changes - (n - 1)) / root), _two_sided(together / root)


def cell_of(string: str) -> int:
    """Number of the string's encoding, length class and evidence against randomness (Fisher's sum of logarithms)."""
    name, values = symbols(string)
    p_values = randomness_tests(values, len(ENCODINGS[name]))
    evidence = -sum(math.log(max(p, 1e-60)) for p in p_values)
    length = sum(len(values) >= least for least in LENGTHS[1:])
    return (list(ENCODINGS).index(name) * len(LENGTHS) + length) * STEPS + min(int(2 * evidence), STEPS - 1)


def ordinary_strings(text: str) -> list[str]:
    """A passage of the text, drawn by its checksum, in the symbols of each encoding; none where it holds a long string."""
    draw = zlib.crc32(text.encode())
    least = LENGTHS[draw % len(LENGTHS)]
    size = 2 * least
    start = draw // len(LENGTHS) % max(len(text) - size, 1)
    passage = text[start:start + size]
    if len(passage) < least or STRING.search(passage):
        return []
    run_together = re.sub("[^A-Za-z]", "", passage)
    forms = [passage.encode().hex(), run_together.upper(), run_together]
    return [form[:least] for form in forms if len(form) >= least]


def scan_text(text: str) -> tuple[list, list, list]:
    known = []
    for order, (kind, pattern, group, least) in enumerate(KNOWN_FORMS):
        known += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known.sort()
    covered = [(start, end) for start, _, _, end in known]
    strings = [
        (m.start(), m.end(), cell_of(m[0])) for m in STRING.finditer(text)
        if not any(start < m.end() and m.start() < end for start, end in covered) and not hides_text(m[0])
    ]
    spans = [{"kind": kind, "start": start, "end": end} for start, _, kind, end in known]
    return spans, strings, [cell_of(s) for s in ordinary_strings(text)]


def random_cells(strings: Counter, ordinary: Counter, false_share: float = FALSE_SHARE) -> list[int]:
    """The cells whose strings count as random, by the Benjamini-Hochberg rule over all of ``strings``."""
    p_values = {}
    for group in {cell // STEPS for cell in strings}:
        cells = range(group * STEPS, (group + 1) * STEPS)
        total, seen = sum(ordinary[c] for c in cells), 0
        for cell in cells:
            seen += ordinary[cell]
            if strings[cell]:
                p_values[cell] = (seen + 1) / (total + 1)
    tested, found, kept = sum(strings.values()), 0, 0
    ranked = sorted(p_values, key=p_values.get)
    for i, cell in enumerate(ranked):
        found += strings[cell]
        if p_values[cell] * tested <= false_share * found:
            kept = i + 1
    limit = p_values[ranked[kept - 1]] if kept else -1
    return sorted(cell for cell in ranked if p_values[cell] <= limit)


def _cell_counts(scans: DataFrame, cells: Column) -> Counter:
    """Rows per cell: at most ``STEPS`` for each encoding and length class."""
    return Counter({r["cell"]: r["count"] for r in scans.select(F.explode(cells).alias("cell")).groupBy("cell").count().collect()})


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``(doc_id, known, spans)``, one row per input row.

    ``known`` lists the spans of known forms and ``spans`` these and the
    random strings outside them, each as ``(kind, start, end)`` in code
    points, by start.  NULL and empty texts have none.  Every row is scanned alone and
    counts once in the corpus statistics, repeated rows and NULL ids
    included.  The texts are read once; the scans are stored in the work folder.
    """

    @F.pandas_udf(SCANNED)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [scan_text(text or "") for text in texts]
        rows = [(known, [{"start": s, "end": e, "cell": c} for s, e, c in strings], cells) for known, strings, cells in found]
        return pd.DataFrame(rows, columns=["known", "strings", "ordinary"])

    spark = docs.sparkSession
    path = f"{fresh_work_dir(spark, 'secret-scan')}/scans"
    docs.select("doc_id", scan("text").alias("scan")).select("doc_id", "scan.*").write.parquet(path)
    scans = spark.read.parquet(path)
    accepted = random_cells(
        _cell_counts(scans, F.col("strings.cell")), _cell_counts(scans, F.col("ordinary")), false_share)
    random = F.transform(
        F.filter("strings", lambda s: s["cell"].isin(accepted)),
        lambda s: F.struct(F.lit(RANDOM_KIND).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    order = {kind: i for i, (kind, *_) in enumerate(KNOWN_FORMS)} | {RANDOM_KIND: len(KNOWN_FORMS)}
    ranks = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ordered = F.array_sort(F.transform(
        F.concat("known", random), lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s.alias("span"))))
    return scans.select("doc_id", "known", F.transform(ordered, lambda s: s["span"]).alias("spans"))
