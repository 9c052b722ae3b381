"""Find the licence of every file from notices in its text or from its folders.

Templates are whole file headers, whole short licences, the openings of long ones, and usual
one-line notices.  Each slides over the words of a text, whatever its line breaks and comment
signs, and is compared by the cosine of sparse TF-IDF vectors.  A file without a notice of its
own inherits from the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycams.llm.blocks import text_blocks
from citycams.llm.components import cut_lineage
from citycams.llm.words import terms_of

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {name} as published by the Free Software Foundation, either version {version} of the License, or "
    "(at your option) any later version. This program is distributed in the hope that it will be useful, but "
    "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
    "PURPOSE. See the GNU {name} for more details. You should have received a copy of the GNU {name} along "
    "with this program. If not, see https://www.gnu.org/licenses/."
)
_GNU_OPENING = (
    "GNU {name} Version {version}, Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy "
    "and distribute verbatim copies of this license document, but changing it is not allowed."
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission. "
)
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED."
)

#: Templates by SPDX identifier.
NOTICES = {
    "AGPL-3.0": [
        _GNU_HEADER.format(name="Affero General Public License", version=3),
        _GNU_OPENING.format(name="Affero General Public License", version=3),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); "
        "you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION 1. Definitions.",
    ],
    "BSD-2-Clause": [_BSD_START + _BSD_END],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        _BSD_START + _BSD_NAMES + _BSD_END,
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "GPL-2.0": [
        _GNU_HEADER.format(name="General Public License", version=2),
        _GNU_OPENING.format(name="General Public License", version=2),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the "
        "GNU General Public License, version 3.",
        _GNU_HEADER.format(name="General Public License", version=3),
        _GNU_OPENING.format(name="General Public License", version=3),
    ],
    "LGPL-3.0": [
        _GNU_HEADER.format(name="Lesser General Public License", version=3),
        _GNU_OPENING.format(name="Lesser General Public License", version=3),
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ],
}
LEAST_SIMILARITY = 0.7
#: Names of files that give their folder a licence.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]es?|copying|notice)(\.[a-z]+)?$"


@dataclass(frozen=True)
class NoticeVectors:
    """Unit TF-IDF vectors of the notices: one row per known term, one column each."""

    names: list[str]
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    unknown_weight: float


def _notice_terms(notices: dict[str, list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Licence of each notice, sorted distinct terms, and term counts by notice."""
    names = [name for name, texts in notices.items() for _ in texts]
    words = terms_of(pa.array([text for texts in notices.values() for text in texts], pa.string()))
    terms, codes = np.unique(words.hashes, return_inverse=True)
    counts = np.zeros((len(terms), len(names)))
    np.add.at(counts, (codes, np.repeat(np.arange(len(names)), np.diff(words.bounds))), 1)
    return names, terms, counts


def _known(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are known terms, and the numbers of these."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    return known, at[known]


def weigh_notices(files: DataFrame, notices: dict[str, list[str]]) -> NoticeVectors:
    """Weigh the terms of the notices by how few of all ``files`` (``text``) hold them."""
    names, terms, counts = _notice_terms(notices)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(len(terms), np.int64), 0
        for block in text_blocks(batches):
            words = terms_of(block.column("text"))
            known, numbers = _known(terms, words.hashes)
            rows = np.repeat(np.arange(len(block)), np.diff(words.bounds))[known]
            held += np.bincount(np.unique(rows * len(terms) + numbers) % len(terms), minlength=len(terms))
            texts += len(block)
        # One row per term, and the number of texts as a last one.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(terms) + 1)), pa.array(np.append(held, texts))], names=["term", "files"]
        )

    found = files.select("text").mapInArrow(run, "term long, files long").groupBy("term").agg(F.sum("files"))
    totals = dict(found.collect())  # one row per term of the notices
    size = totals.get(len(terms), 0)
    weights = np.log((1 + size) / (1 + np.array([totals.get(n, 0) for n in range(len(terms))]))) + 1
    vectors = counts * weights[:, None]
    return NoticeVectors(names, terms, weights, vectors / np.linalg.norm(vectors, axis=0), counts.sum(0).astype(int), float(np.log(1 + size) + 1))


def best_notices(texts: pa.Array, notices: NoticeVectors) -> tuple[np.ndarray, np.ndarray]:
    """The closest template to any run of words of each text, and the cosine between them.

    A run is as long as the template, or the whole text if that is shorter.  The cosine is 0
    where no template reaches ``LEAST_SIMILARITY``.
    """
    words = terms_of(texts)
    known, numbers = _known(notices.terms, words.hashes)
    weights = np.full(len(words.hashes), notices.unknown_weight)
    weights[known] = notices.weights[numbers]
    squares = np.append(0, np.cumsum(weights**2))
    counts = np.diff(words.bounds)
    text_of = np.repeat(np.arange(len(texts)), counts)
    text_ends = np.repeat(words.bounds[1:], counts)
    text_starts = np.repeat(words.bounds[:-1], counts)
    places = np.arange(len(weights))
    found = []
    for notice, length in enumerate(notices.lengths.tolist()):
        products = np.zeros(len(weights) + 1)
        products[1:][known] = weights[known] * notices.vectors[numbers, notice]
        products = np.cumsum(products)
        ends = np.minimum(places + length, text_ends)
        # Repeated words only make a run's vector longer, so the cosine is never above this.
        most = (products[ends] - products[:-1]) / np.sqrt(squares[ends] - squares[:-1])
        at = np.flatnonzero((most >= LEAST_SIMILARITY) & ((places + length <= text_ends) | (places == text_starts)))
        found += zip(most[at].tolist(), text_of[at].tolist(), at.tolist(), ends[at].tolist(), [notice] * len(at), strict=True)
    best, cosine = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for most, text, start, end, notice in sorted(found, key=lambda run: (-run[0], *run[1:])):
        if most > cosine[text]:
            _, first, times = np.unique(words.hashes[start:end], return_index=True, return_counts=True)
            own = times * weights[start:end][first]
            exact = most * np.sqrt((squares[end] - squares[start]) / np.sum(own**2))
            if exact >= LEAST_SIMILARITY and exact > cosine[text]:
                best[text], cosine[text] = notice, exact
    return best, cosine


def file_licences(
    files: DataFrame,
    notices: dict[str, list[str]] | None = None,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """The licence of each file, from its own text or the nearest folder above it.

    Returns one row per input row: the id column, ``path``, ``licence`` (null if there is
    none), ``similarity`` of the notice found in the file itself (null without one), and
    ``licence_path``, the file that holds the notice.  Whole texts are searched.  If a folder has several licence files, the most similar notice counts, then the
    first path.  Null or empty texts hold no notice; a file with a null path inherits
    nothing.  Repeated rows give equal rows; other columns are not read.
    """
    source = files.select(
        files[id_column].alias("id"), files[path_column].alias("path"), files[text_column].alias("text")
    )
    vectors = weigh_notices(source, notices or NOTICES)
    kinds = T.StructType(
        [*source.schema.fields[:2], T.StructField("own", T.StringType()), T.StructField("similarity", T.DoubleType())]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            best, cosine = best_notices(block.column("text"), vectors)
            found = cosine > 0
            names = [vectors.names[n] if f else None for n, f in zip(best.tolist(), found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*block.columns[:2], pa.array(names, pa.string()), pa.array(cosine, pa.float64(), mask=~found)],
                names=kinds.names,
            )

    scanned = cut_lineage(source.mapInArrow(run, kinds))
    return _with_inherited(scanned).withColumnRenamed("id", id_column)


def _with_inherited(scanned: DataFrame) -> DataFrame:
    """Give files without a notice the licence of the nearest folder above them."""
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)  # the top folder is empty
    placed = scanned.withColumn("folder", F.when(F.col("path").isNotNull(), folder))
    given = (
        placed.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min(F.struct(-F.col("similarity"), "path", "own")).alias("given"))
    )
    folders = placed.select("folder").where("folder is not null").distinct()
    steps = F.expr("transform(sequence(0, size(split(folder, '/'))), n -> array_join(slice(split(folder, '/'), 1, n), '/'))")
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(steps)).alias("above"))
        .join(given, "above")
        .groupBy("folder")
        .agg(F.max_by("given", F.length("above")).alias("given"))
    )
    return placed.join(nearest, "folder", "left").select(
        "id",
        "path",
        F.coalesce("own", "given.own").alias("licence"),
        "similarity",
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("licence_path"),
    )
