"""Find licence notices by comparing text with licence templates.

Passages and templates are normalised to lower-case words and compared by
the Dice coefficient of their word pairs. Sets whose sizes differ too much
cannot reach the threshold, so a passage is only compared with templates of
a fitting size, and most passages with none.

Licences resemble each other, above all versions of the same one. Where
several match at one place, the one that explains most of it counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.words import ASCII_GAPS, lower_table, piece_hashes, run_hashes, text_chunks, word_bounds, word_hashes

LEAST_DICE = 0.8

_LETTERS = lower_table(ASCII_GAPS)

# Notices as authors put them into their texts, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


# Headers of source files. Each GNU licence and version has the same one but for its name.
_GNU = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
_GNU_GRANTS = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public License version {1} as published by the Free Software Foundation.",
]
_GNU_WARRANTY = " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details. You should have received a copy of the GNU {0} Public License along with this program."
_GNU_NOTICE = "This work is licensed under the GNU {0} Public License, version {1}."
HEADERS = [(licence, form.format(name, version)) for licence, name, version in _GNU for form in (_GNU_NOTICE, *_GNU_GRANTS, *(g + _GNU_WARRANTY for g in _GNU_GRANTS))] + [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("ISC", "Licensed under the ISC License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
]


def notice_templates(spark: SparkSession) -> DataFrame:
    """Short notices, headers of source files and whole licence texts."""
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files("llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return spark.createDataFrame([*NOTICES, *HEADERS, *texts], "licence string, template string")


def _unit_bounds(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Where lines, paragraphs and texts begin, each followed by the end."""
    lines = np.flatnonzero(data == 10) + 1
    blank = lines[1:][np.diff(lines) == 1]
    return [np.unique(np.r_[starts, lines]), np.unique(np.r_[starts, blank]), np.unique(starts)] if len(data) else []


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return run_hashes(hashes, 2)


def _windows(places: np.ndarray, size: int, least: int) -> np.ndarray:
    """Where runs of ``size`` begin that hold at least ``least`` of the sorted places, the fullest of each neighbourhood."""
    if len(places) < least:
        return places[:0]
    held = np.searchsorted(places, places + size) - np.arange(len(places))
    dense = np.flatnonzero(held >= least)
    fullest = []
    while len(dense):
        near = dense[places[dense] < places[dense[0]] + size]
        fullest.append(near[np.argmax(held[near])])
        dense = dense[len(near) :]
    return places[np.array(fullest, dtype=np.int64)]


def _apart(matches: list[tuple[int, int, float, str]]) -> dict[str, float]:
    """The best Dice by licence, without matches that a better one of another licence covers by half."""
    kept: list[tuple[int, int, float, str]] = []
    # Dice times length: a long licence text outdoes the short notices within it.
    for begin, end, dice, licence in sorted(matches, key=lambda m: (-m[2] * m[2] * (m[1] - m[0]), m)):
        if all(licence == k[3] or 2 * (min(end, k[1]) - max(begin, k[0])) <= end - begin for k in kept):
            kept.append((begin, end, dice, licence))
    found: dict[str, float] = {}
    for *_, dice, licence in kept:
        found[licence] = max(dice, found.get(licence, 0.0))
    return found


def scan_licences(texts: DataFrame, templates: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = LEAST_DICE) -> DataFrame:
    """Match the lines, paragraphs and the whole of each text with templates, and every run of a template's length.

    ``templates`` has the columns ``licence`` and ``template`` and must be
    small (thousands of rows), as each task gets them all. Returns one row
    per row of ``texts``: the id column, ``licence`` (of the closest
    template, ties to the first by name), ``dice`` and ``licences`` (all that
    match, sorted; of several at one place only the best). A text without a match, also a null or empty one, has a
    null licence and none that match. Templates that are null or have fewer
    than two words match nothing. Repeated rows each get a row.
    """
    known = []
    for licence, template in templates.select("licence", "template").dropna().distinct().orderBy("licence", "template").collect():
        for _, data, starts in text_chunks(pa.array([template])):
            counts = Counter(_pairs(word_hashes(data, starts, _LETTERS)[0]).tolist())
            if counts:
                known.append((licence, counts, counts.total()))
    pairs = np.unique(np.array([p for _, counts, _ in known for p in counts], dtype=np.uint64))
    members = [np.isin(pairs, np.array(list(counts), dtype=np.uint64)) for _, counts, _ in known]
    # Dice reaches d only if the smaller side has d / (2 - d) of the larger one's pairs.
    bound = least / (2 - least)
    smallest, largest = min((n for *_, n in known), default=0) * bound, max((n for *_, n in known), default=0) / bound

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches: list[list[tuple[int, int, float, str]]] = [[] for _ in range(len(batch))]
            for row, data, starts in text_chunks(batch.column("text")) if known else ():
                letters = _LETTERS[data]
                first, last = word_bounds(letters, starts)
                runs = _pairs(piece_hashes(letters, first, last))
                at = np.minimum(np.searchsorted(pairs, runs), len(pairs) - 1)
                hit = pairs[at] == runs
                hits = np.r_[0, np.cumsum(hit)]

                def compare(text: int, begin: int, end: int, templates: list[tuple[str, Counter, int]]) -> None:
                    own = Counter(runs[begin:end].tolist())
                    for licence, counts, n in templates:
                        if bound * n <= end - begin <= n / bound:
                            dice = 2 * (own & counts).total() / (end - begin + n)
                            if dice >= least:
                                matches[row + text].append((begin, end, dice, licence))

                for bounds in _unit_bounds(data, starts):
                    words = np.searchsorted(first, bounds)
                    begin, end = words[:-1], np.maximum(words[:-1], words[1:] - 1)
                    size, common = end - begin, hits[np.minimum(end, len(hits) - 1)] - hits[np.minimum(begin, len(hits) - 1)]
                    fits = (size >= smallest) & (size <= largest) & (2 * common >= least * (size + smallest)) & (common > 0)
                    for unit in np.flatnonzero(fits):
                        compare(int(np.searchsorted(starts, bounds[unit], side="right")) - 1, int(begin[unit]), int(end[unit]), known)

                # The runs of different texts lie a long way apart, so no window spans two.
                places = np.flatnonzero(hit)
                ends = np.searchsorted(first, starts)
                owner = np.searchsorted(ends, places, side="right") - 1
                apart = places + owner * int(largest + 1)
                for template, member in zip(known, members, strict=True):
                    own = member[at[places]]
                    for begin in _windows(apart[own], template[2], int(np.ceil(bound * template[2]))):
                        k = int(np.searchsorted(apart, begin))
                        compare(int(owner[k]), int(places[k]), int(min(places[k] + template[2], ends[owner[k] + 1] - 1)), [template])
            found = [_apart(m) for m in matches]
            best = [min(f, key=lambda k: (-f[k], k)) if f else None for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(best, pa.string()), pa.array([f[b] if f else None for f, b in zip(found, best, strict=True)], pa.float64()), pa.array([sorted(f) for f in found], pa.list_(pa.string()))],
                names=["id", "licence", "dice", "licences"],
            )

    source = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([source.schema["id"], *T.StructType.fromDDL("licence string, dice double, licences array<string>").fields])
    return source.mapInArrow(scan, schema).withColumnRenamed("id", id_column)
