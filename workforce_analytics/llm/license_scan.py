"""Licence notices in texts, by similarity to templates.

Templates are short notices, the standard headers of source files, and full
licence texts.  A text is cut into sentences, and every run of consecutive
sentences that is about as long as a template is compared with it: the Dice
coefficient of their word bigrams must reach ``LEAST_DICE``.  The coefficient
cannot exceed what the two lengths allow, so templates too long or too short
for a run are not compared with it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8


def _gnu_header(name: str, version: str, kind: str = "program") -> str:
    return (f"This {kind} is free software; you can redistribute it and/or modify it under the terms of the {name} as published"
            f" by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
            f" This {kind} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
            f" warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
            f" You should have received a copy of the {name} along with this {kind}. If not, see <https://www.gnu.org/licenses/>.")


# Short notices and standard headers by which texts and files state their licence.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"
                   " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
                   " software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR"
                   " CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing"
                   " permissions and limitations under the License."),
    ("GPL-2.0", _gnu_header("GNU General Public License", "2")),
    ("GPL-3.0", _gnu_header("GNU General Public License", "3")),
    ("LGPL-2.1", _gnu_header("GNU Lesser General Public License", "2.1", "library")),
    ("LGPL-3.0", _gnu_header("GNU Lesser General Public License", "3")),
    ("AGPL-3.0", _gnu_header("GNU Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
                " not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
                " 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
)
# Full texts, each in a file named after its licence.
FULL_TEXTS = tuple(
    (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
    for file in sorted(resources.files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name)
)
ALL_TEMPLATES = TEMPLATES + FULL_TEXTS

_BREAK = re.compile(r"(?<=[.!?;])\s+|\n+")
_WORDS = re.compile(r"\w+(?:\.\d+)*")


def word_bigrams(text: str) -> Counter:
    """Pairs of neighbouring words, ignoring case and punctuation, with a mark for the start and the end."""
    words = ["", *_WORDS.findall(text.lower()), ""]
    return Counter(zip(words, words[1:]))


class Templates:
    """Templates with the range of run lengths (in bigrams) that can reach the least coefficient."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = ALL_TEMPLATES, least: float = LEAST_DICE):
        self.least = least
        self.all = []
        # Templates that hold a bigram, with how often.
        self.owners = defaultdict(list)
        for k, (name, text) in enumerate(templates):
            grams = word_bigrams(text)
            size = grams.total()
            self.all.append((name, grams, size, size * least / (2 - least), size * (2 - least) / least))
            for pair, n in grams.items():
                self.owners[pair].append((k, n))

    def best(self, text: str) -> tuple[float, str] | None:
        """The best template for a run of sentences, if any reaches the least coefficient."""
        grams = word_bigrams(text)
        size, found = grams.total(), None
        for name, template, length, low, high in self.all:
            if low <= size <= high:
                dice = 2 * (grams & template).total() / (size + length)
                if dice >= self.least and (found is None or dice > found[0]):
                    found = dice, name
        return found

    def scan(self, text: str | None) -> list[dict]:
        """Notices in order, none overlapping another; of overlapping ones the run that agrees in most bigrams counts."""
        words = _WORDS.findall((text or "").lower())
        pairs = list(zip(words, words[1:]))
        # A match shares at least low of a template's bigrams, all but two of them inside the text.
        within = Counter()
        for pair in self.owners.keys() & set(pairs):
            for k, n in self.owners[pair]:
                within[k] += n
        likely = [t for k, t in enumerate(self.all) if within[k] + 2 >= t[3]]
        if not words or not likely:
            return []
        sentences = [s for s in _BREAK.split(text) if s]
        starts = [0]
        for sentence in sentences:
            starts.append(starts[-1] + len(_WORDS.findall(sentence.lower())))
        runs = [run for template in likely for run in self._runs(template, words, pairs, starts)]
        taken, chosen = bytearray(len(sentences)), []
        for _, first, stop in sorted(runs, key=lambda run: (-run[0], run[1:])):
            if 1 not in taken[first:stop]:
                taken[first:stop] = b"\1" * (stop - first)
                chosen.append((first, stop))
        notices = []
        for first, stop in sorted(chosen):
            notice = " ".join(sentences[first:stop])
            dice, name = self.best(notice)
            notices.append({"license": name, "dice": dice, "notice": notice})
        return notices

    def _runs(self, template: tuple, words: list[str], pairs: list[tuple], starts: list[int]) -> Iterator[tuple[int, int, int]]:
        """Runs of sentences that match the template: bigrams that agree less those that do not, first sentence, stop."""
        _, grams, length, low, high = template
        hits = [p for p, pair in enumerate(pairs) if pair in grams]
        for first, start in enumerate(starts[:-1]):
            at = bisect_left(hits, start)
            if start == starts[first + 1] or bisect_left(hits, start + high) - at + 2 < low:
                continue
            left, shared = dict(grams), ("", words[start]) in grams
            for stop in range(first + 1, len(starts)):
                end = starts[stop]
                size = end - start + 1
                if size > high:
                    break
                while at < len(hits) and hits[at] < end - 1:
                    pair = pairs[hits[at]]
                    at += 1
                    if left[pair]:
                        left[pair] -= 1
                        shared += 1
                common = shared + ((words[end - 1], "") in grams)
                if size >= low and 2 * common / (size + length) >= self.least:
                    yield 3 * common - size - length, first, stop


def scan_licenses(
    docs: DataFrame, templates: tuple[tuple[str, str], ...] = ALL_TEMPLATES, least: float = LEAST_DICE
) -> DataFrame:
    """``(doc_id, notices)``, one row per input row.

    ``notices`` lists ``(license, dice, notice)``; NULL, empty and unlicensed
    texts have none.
    """

    @F.pandas_udf("array<struct<license: string, dice: double, notice: string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Templates(templates, least)
        for texts in batches:
            yield pd.Series([known.scan(t) for t in texts], dtype=object)

    return docs.select("doc_id", scan("text").alias("notices"))
