"""Fill-in-the-middle training texts, by a piece table.

A text is a list of pieces, each a stretch of one of two buffers that never
change: the text's own bytes and the row of sentinels.  Cutting splits a
piece, an arrangement puts the parts in another order with sentinels before
them, and the inverse order restores the text.  Bytes are copied only when a
list is written out; digests read the pieces one after another.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel that stands before each part.
SENTINELS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
# Order of the parts in each form; the text itself has them as prefix, middle, suffix.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
TEXT_ORDER = ("prefix", "middle", "suffix")

_SENTINEL_BUFFER = b"".join(SENTINELS.values())


class Piece(NamedTuple):
    """The bytes ``start`` to ``end`` of a buffer: 0 is the text, 1 the sentinels."""

    buffer: int
    start: int
    end: int


def sentinel(part: str) -> Piece:
    start = _SENTINEL_BUFFER.index(SENTINELS[part])
    return Piece(1, start, start + len(SENTINELS[part]))


def cut(pieces: list[Piece], offset: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after an offset; a piece that holds it is split."""
    before, after = [], []
    for piece in pieces:
        size = piece.end - piece.start
        at = min(max(offset, 0), size)
        if at > 0:
            before.append(piece._replace(end=piece.start + at))
        if at < size:
            after.append(piece._replace(start=piece.start + at))
        offset -= size
    return before, after


def arrange(parts: dict[str, list[Piece]], form: str) -> list[Piece]:
    return [piece for part in FORMS[form] for piece in (sentinel(part), *parts[part])]


def written(pieces: list[Piece], text: bytes) -> bytes:
    buffers = text, _SENTINEL_BUFFER
    return b"".join(buffers[p.buffer][p.start:p.end] for p in pieces)


def digest(pieces: list[Piece], text: bytes) -> str:
    """SHA-256 of what the pieces spell, without joining them."""
    buffers, state = (memoryview(text), memoryview(_SENTINEL_BUFFER)), hashlib.sha256()
    for p in pieces:
        state.update(buffers[p.buffer][p.start:p.end])
    return state.hexdigest()


def original_pieces(output: bytes, form: str) -> list[Piece]:
    """The text's pieces inside an arranged output, in the order of the text."""
    rest = [Piece(0, 0, len(output))]
    if form not in FORMS:
        return rest
    parts = {}
    # The last part comes off first; no part holds a sentinel, so each stands once.
    for part in reversed(FORMS[form]):
        at = output.index(SENTINELS[part])
        rest, tail = cut(rest, at)
        parts[part] = cut(tail, len(SENTINELS[part]))[1]
    return [piece for part in TEXT_ORDER for piece in parts[part]]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; a last line may lack one."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def _characters(pieces: list[Piece], text: bytes) -> int:
    """Code points in pieces of the text: all bytes but those that continue one."""
    data = np.frombuffer(text, np.uint8)
    return sum(int(np.count_nonzero(data[p.start:p.end] & 0xC0 != 0x80)) for p in pieces)


def draws(seed: int, key: str) -> Column:
    """Four numbers below 2**32 from the digest of ``seed:key``; NULL for a NULL key."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    numbers = [F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    return F.when(F.col(key).isNotNull(), F.array(*numbers))


ARRANGED = "text string, form string, lines long, prefix_chars long, middle_chars long, sha256 string"


def fill_in_middle(text: str, drawn: Column, percent: int = 100, percent_spm: int = 50) -> Column:
    """The text with its middle moved to the end, as a struct of ``ARRANGED``.

    ``drawn`` holds four numbers (see :func:`draws`): the first two choose
    the line borders where the middle starts and ends, the third whether the
    text is changed at all (``percent`` of texts are), the fourth whether the
    suffix comes first (``spm``, ``percent_spm`` of them) or second
    (``psm``).  The form is ``plain`` and the text unchanged if it is empty
    or NULL, holds a sentinel, or has no numbers drawn; part sizes are NULL
    then.  Each row is treated alone, so repeated rows give repeated results.
    """

    @F.pandas_udf(ARRANGED)
    def arranged(texts: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        rows = []
        for value, h in zip(texts, numbers):
            data = (value or "").encode()
            whole, ends = [Piece(0, 0, len(data))], line_ends(data)
            if not data or h is None or h[2] % 100 >= percent or any(s in data for s in SENTINELS.values()):
                rows.append((value or "", "plain", len(ends), None, None, digest(whole, data)))
                continue
            borders = np.append(0, ends)
            first, last = sorted((h[0] % len(borders), h[1] % len(borders)))
            head, suffix = cut(whole, int(borders[last]))
            prefix, middle = cut(head, int(borders[first]))
            form = "spm" if h[3] % 100 < percent_spm else "psm"
            pieces = arrange({"prefix": prefix, "middle": middle, "suffix": suffix}, form)
            rows.append((written(pieces, data).decode(), form, len(ends), _characters(prefix, data),
                         _characters(middle, data), digest(pieces, data)))
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in ARRANGED.split(", ")])
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return arranged(text, drawn)


def restore_text(text: Column, form: Column) -> Column:
    """The original of an arranged text, as ``struct<text string, sha256 string>``; NULL counts as an empty plain text."""

    @F.pandas_udf("text string, sha256 string")
    def restored(texts: pd.Series, forms: pd.Series) -> pd.DataFrame:
        rows = []
        for value, kind in zip(texts, forms):
            data = (value or "").encode()
            pieces = original_pieces(data, kind)
            rows.append((written(pieces, data).decode(), digest(pieces, data)))
        return pd.DataFrame(rows, columns=["text", "sha256"])

    return restored(text, form)
