"""Licence of every file: from its own text, or else from the nearest directory above that has a licence file.

Each line is compared with the short notices of known licences, and each
paragraph, the comment at a text's head and the whole text with their usual
headers and full texts, by the cosine of sparse TF-IDF vectors.  Only words that some notice holds have
weights worth keeping; how many texts hold each of them is counted over the
whole corpus, and any other word counts as rare.  A text that consists mostly of
a notice is a licence file, and speaks for all files below its directory that
name no licence themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.llm.bpe import spread
from tessellake.llm.texts import IS_PUNCTUATION, Words, find_words, text_chunks
from tessellake.session import ship_package
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

#: Usual short notices of public licences, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0-only": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_REST = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
             "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the "
             "GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.")
_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
           "You may obtain a copy of the License at")
#: Usual headers of source files that run over several lines: the whole header, and the paragraph that names the licence.
HEADERS = [
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
     'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
     "See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
     "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    *((name, _GNU.format(title, version) + rest.format(title)) for name, title, version in (
        ("GPL-2.0-or-later", "General Public License", "2"), ("GPL-3.0-or-later", "General Public License", "3"),
        ("LGPL-2.1-or-later", "Lesser General Public License", "2.1"), ("LGPL-3.0-or-later", "Lesser General Public License", "3"),
        ("AGPL-3.0-or-later", "Affero General Public License", "3")) for rest in ("", _GNU_REST)),
]
#: What the Affero licence adds to the text of the GPL, version 3.
_REMOTE = ("Remote Network Interaction. Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
           "prominently offer all users interacting with it remotely through a computer network an opportunity to receive the Corresponding "
           "Source of your version by providing access to the Corresponding Source from a network server at no charge.")
LEAST_COSINE = 0.7
#: A text is a licence file if its notice has at least this share of its words.
FILE_SHARE = 0.5


_BLANK = re.compile(rb"\n[ \t\r]*(?=\n)")
#: The comment that a file begins with, in the usual forms.
_HEAD = re.compile(rb"\s*(?:#![^\n]*\n\s*)?(?:/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|(?:[ \t]*(?://|#|--|;|%)[^\n]*(?:\n|\Z)|[ \t\r]*\n)+)", re.S)


def full_texts() -> list[tuple[str, str]]:
    """Names and full texts of licences."""
    texts = {p.stem: p.read_text() for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}
    affero = texts["GPL-3.0-only"].replace("GNU General Public License", "GNU Affero General Public License")
    return [*texts.items(), ("AGPL-3.0-only", affero + _REMOTE)]


class Notices:
    """Notices, given by name and text, as word counts over one sorted vocabulary of word hashes."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        data, offsets = _laid_out([text for _, text in notices])
        words = find_words(data, offsets, between=IS_PUNCTUATION)
        self.words, at = np.unique(words.hashes, return_inverse=True)
        self.has = np.zeros((len(self.names), len(self.words)))
        np.add.at(self.has, (words.owners(), at), 1)
        self.likely = np.zeros(1 << 16, dtype=bool)
        self.likely[(self.words >> np.uint64(48)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word in the vocabulary, or -1."""
        out = np.full(len(hashes), -1)
        some = np.flatnonzero(self.likely[(hashes >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.words, hashes[some]), len(self.words) - 1)
        hit = self.words[at] == hashes[some]
        out[some[hit]] = at[hit]
        return out


def _laid_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in raw])])


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of all lines as offsets of their own, and the text each belongs to."""
    bounds = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    return bounds, np.searchsorted(offsets, bounds[:-1], side="right") - 1


def best_notices(data: np.ndarray, offsets: np.ndarray, notices: Notices, idf: np.ndarray, rare: float,
                 least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the best matching notice (or -1), its cosine, and the share of words in the matching line."""
    n = len(offsets) - 1
    best, cosine, share = np.full(n, -1), np.zeros(n), np.zeros(n)
    bounds, owner = _lines(data, offsets)
    words = find_words(data, bounds, between=IS_PUNCTUATION)
    at = notices.find(words.hashes)
    line = words.owners()
    known = np.flatnonzero(at >= 0)
    if not len(known):
        return best, cosine, share
    lines, row = np.unique(line[known], return_inverse=True)
    vectors = np.zeros((len(lines), len(notices.words)))
    np.add.at(vectors, (row, at[known]), 1)
    sizes = np.diff(words.bounds)
    others = sizes[lines] - vectors.sum(axis=1)
    weighted, wanted = vectors * idf, notices.has * idf
    norm = np.sqrt((weighted**2).sum(axis=1) + others * rare**2)
    found = weighted @ wanted.T / norm[:, None] / np.sqrt((wanted**2).sum(axis=1))
    which, high = found.argmax(axis=1), found.max(axis=1)
    total = np.bincount(owner, sizes, minlength=n)
    for i in np.flatnonzero(high >= least):
        text = owner[lines[i]]
        if high[i] > cosine[text]:
            best[text], cosine[text], share[text] = which[i], high[i], sizes[lines[i]] / total[text]
    return best, cosine, share


def best_blocks(data: np.ndarray, offsets: np.ndarray, notices: Notices, idf: np.ndarray, rare: float,
                least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`best_notices`, for paragraphs, the comment at each text's head, and whole texts.

    A match with most of a text goes before closer ones with less of it.
    """
    n, raw = len(offsets) - 1, data.tobytes()
    best, cosine, share = np.full(n, -1), np.zeros(n), np.zeros(n)
    words = find_words(data, offsets, between=IS_PUNCTUATION)
    at, total = notices.find(words.hashes), np.diff(words.bounds)
    breaks = np.unique(np.concatenate([np.array([m.end() for m in _BLANK.finditer(raw)], dtype=np.int64), offsets]))
    heads = [(a, m.end()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True) if (m := _HEAD.match(raw, a, b))]
    for first, last in ((offsets[:-1], offsets[1:]), (breaks[:-1], breaks[1:]), np.array(heads, dtype=np.int64).reshape(-1, 2).T):
        for block, which, high in _close_blocks(words, at, first, last, notices, idf, rare, least):
            text = np.searchsorted(offsets, first[block], side="right") - 1
            part = np.diff(np.searchsorted(words.starts, [first[block], last[block]]))[0] / total[text]
            if (part >= FILE_SHARE, high) > (share[text] >= FILE_SHARE, cosine[text]):
                best[text], cosine[text], share[text] = which, high, part
    return best, cosine, share


def _close_blocks(words: Words, at: np.ndarray, first: np.ndarray, last: np.ndarray, notices: Notices, idf: np.ndarray, rare: float,
                  least: float) -> Iterator[tuple[int, int, float]]:
    """Blocks, given by their bytes, that are close to a notice: ``(block, notice, cosine)``."""
    begin, end = np.searchsorted(words.starts, first), np.searchsorted(words.starts, last)
    sizes, width = end - begin, len(notices.words)
    owner, found = np.repeat(np.arange(len(first)), sizes), at[spread(begin, sizes)]
    keys, times = np.unique(owner[found >= 0] * width + found[found >= 0], return_counts=True)
    block, word = keys // width, keys % width
    weight = times * idf[word]
    known = np.bincount(block, weight**2, minlength=len(first))
    norm = known + (sizes - np.bincount(block, times, minlength=len(first))) * rare**2
    # No cosine exceeds the share of known words in a block's length, so most blocks need no comparison.
    some = (known >= least**2 * norm)[block]
    if not some.any():
        return
    wanted = notices.has * idf
    wanted /= np.sqrt((wanted**2).sum(axis=1, keepdims=True))
    blocks, begins = np.unique(block[some], return_index=True)
    scores = np.stack([np.add.reduceat(weight[some] * w[word[some]], begins) for w in wanted], axis=1) / np.sqrt(norm[blocks])[:, None]
    for i in np.flatnonzero(scores.max(axis=1) >= least):
        yield int(blocks[i]), int(scores[i].argmax()), float(scores[i].max())


def scan_notices(df: DataFrame, text_col: str = "text", notices: dict[str, str] | None = None,
                 least: float = LEAST_COSINE) -> DataFrame:
    """The table with ``own_license``, ``cosine`` and ``is_license_file`` in place of the text column."""
    spark = df.sparkSession
    ship_package(spark)
    short = list((notices or NOTICES).items())
    known, longer = Notices(short), Notices(short if notices else [*short, *HEADERS, *full_texts()])
    size = len(longer.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = 0, np.zeros(size, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                words = find_words(data, offsets, between=IS_PUNCTUATION)
                at = longer.find(words.hashes)
                some = np.flatnonzero(at >= 0)
                held += np.bincount(np.unique(words.owners()[some] * size + at[some]) % size, minlength=size)
                texts += len(offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size)), pa.array(np.append(texts, held))], ["word", "texts"])

    counted = df.select(F.col(text_col).cast("string")).mapInArrow(count, "word long, texts long") \
        .groupBy("word").agg(F.sum("texts")).collect()
    frequency = np.zeros(size + 1)
    for word, texts in counted:
        frequency[word + 1] = texts
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1
    short_idf = idf[longer.find(known.words)]
    rare = float(np.log(1 + frequency[0]) + 1)
    at, rest = df.columns.index(text_col), [c for c in df.columns if c != text_col]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = pa.RecordBatch.from_arrays([c for i, c in enumerate(batch.columns) if i != at], rest)
            for first, last, data, offsets in text_chunks(batch.column(at)):
                best, cosine, share = best_notices(data, offsets, known, short_idf, rare, least)
                block, block_cosine, block_share = best_blocks(data, offsets, longer, idf, rare, least)
                mostly, block_mostly = share >= FILE_SHARE, block_share >= FILE_SHARE
                wider = (block >= 0) & ((block_mostly & ~mostly) | ((block_mostly == mostly) & (block_cosine > cosine)))
                names = [longer.names[b] if w else known.names[a] if a >= 0 else None for a, b, w in zip(best, block, wider, strict=True)]
                cosine, share = np.where(wider, block_cosine, cosine), np.where(wider, block_share, share)
                yield pa.RecordBatch.from_arrays(
                    [*others.slice(first, last - first).columns, pa.array(names, pa.string()), pa.array(cosine), pa.array(share >= FILE_SHARE)],
                    [*rest, "own_license", "cosine", "is_license_file"])

    schema = df.select(*rest, F.lit("").alias("own_license"), F.lit(0.0).alias("cosine"), F.lit(True).alias("is_license_file")).schema
    schema["own_license"].nullable = True
    return df.mapInArrow(scan, schema)


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def license_scan(df: DataFrame, path_col: str, text_col: str = "text", notices: dict[str, str] | None = None,
                 least: float = LEAST_COSINE) -> DataFrame:
    """Licence of every file, its own or inherited.

    Returns all columns but the text, with ``own_license``, ``cosine``,
    ``is_license_file``, ``license`` and ``licensed_by`` (the directory whose
    licence file speaks for the file; null for its own notice).  The nearest
    directory wins; within one, the better match, then the name.  Files without
    a path inherit nothing, and null or empty text names no licence.  Every row
    gives one row; an empty table gives none.  Columns that have one of these names already are replaced.
    """
    df = df.drop("own_license", "cosine", "is_license_file", "license", "licensed_by")
    scanned = Lake(df.sparkSession).publish_and_read(scan_notices(df, text_col, notices, least), "corpus/license_notices")
    directories = scanned.filter("is_license_file").groupBy(_parent(F.col(path_col)).alias("licensed_by")) \
        .agg(F.max_by("own_license", F.struct("cosine", "own_license")).alias("directory_license")).filter("licensed_by is not null")
    # Directories are looked up, not files: a directory's files share one answer.
    asked = scanned.select(_parent(F.col(path_col)).alias("asked directory")).filter("`asked directory` is not null").distinct()
    parts = F.split("asked directory", "/")
    above = asked.select("asked directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"), parts.alias("parts")) \
        .select("asked directory", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("licensed_by")).distinct()
    nearest = above.join(directories, "licensed_by").groupBy("asked directory") \
        .agg(F.max_by(F.struct("licensed_by", "directory_license"), "depth").alias("nearest"))
    inherits = F.col("own_license").isNull() & F.col("nearest").isNotNull()
    return scanned.withColumn("asked directory", _parent(F.col(path_col))).join(nearest, "asked directory", "left").select(
        *[c for c in scanned.columns], F.coalesce("own_license", "nearest.directory_license").alias("license"),
        F.when(inherits, F.col("nearest.licensed_by")).alias("licensed_by"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every document, taking its source and language as the directories above it."""
    documents = read_table(spark, root, "documents", ["doc_id", "source", "lang", "text"])
    return license_scan(documents.select("doc_id", F.concat_ws("/", "source", "lang", "doc_id").alias("path"), "text"), "path")
