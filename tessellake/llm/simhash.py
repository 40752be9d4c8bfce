"""Near-duplicate documents by SimHash fingerprints and fuzzy keys from the binary Golay code.

A fingerprint holds, for each of 64 bits, the majority of the hashes of a
text's word shingles.  To find fingerprints that differ in few bits without
comparing all of them, each is cut into three segments.  Four differing bits
leave two segments that differ in at most two bits together.  Every 23-bit word
lies near codewords of the Golay code: two words at most two bits apart have a
word midway, whose codeword is within three bits of it and so within four of
both.  A segment's keys are therefore all codewords within four bits (one or
six), and close fingerprints share a key pair in some two segments.  Rows that
share a key pair are compared bit by bit.

Equal fingerprints are folded before the search, so a group of copies is one
row in it however large it is; only links between different fingerprints are
sought, and a task reduces them to a forest before it passes them on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.llm.components import forest
from tessellake.llm.texts import text_chunks
from tessellake.operators.components import connected_components
from tessellake.session import ship_package
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

SEED = 42
MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
_ALL_PAIRS = 24
_HELD_LINKS = 500_000


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """XXH64 of each run of ``length`` words joined by spaces; of the whole sequence if it is shorter."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    joined = b" ".join(words)
    if len(words) <= length:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)], dtype=np.uint64)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    spans = map(slice, (ends - sizes)[:len(words) - length + 1].tolist(), ends[length - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[s], SEED) for s in spans), dtype=np.uint64, count=len(words) - length + 1)


def fingerprint(hashes: np.ndarray) -> int:
    """Each bit is 1 if it is set in over half of the hashes; zero without hashes."""
    counts = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """``(id, fp)`` per row: the fingerprint of the whole text as a signed long.  Null text counts as empty."""
    ship_package(df.sparkSession)
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                raw, at = data.tobytes(), offsets.tolist()
                made = [fingerprint(shingle_hashes(raw[a:b], shingle)) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first),
                                                  pa.array(np.array(made, dtype=np.uint64).view(np.int64))], ["id", "fp"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fp long")


class GolayKeys:
    """Indices of the codewords within four bits of a word of up to 23 bits."""

    def __init__(self) -> None:
        rest = np.arange(4096, dtype=np.int64) << 11
        for bit in range(22, 10, -1):
            rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
        self.rest = rest
        errors: list[list[int]] = [[] for _ in range(2048)]
        for weight in range(5):
            for bits in combinations(range(23), weight):
                e = sum(1 << b for b in bits)
                errors[int(rest[e >> 11]) ^ (e & 2047)].append(e)
        self.count = np.array([len(e) for e in errors])
        self.errors = np.array([e + [0] * (6 - len(e)) for e in errors])

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to six codeword indices (12 bits each) for each word, and how many of them count."""
        syndrome = self.rest[words >> 11] ^ (words & 2047)
        return (words[:, None] ^ self.errors[syndrome]) >> 11, self.count[syndrome]


def fuzzy_keys(fps: np.ndarray, golay: GolayKeys) -> tuple[np.ndarray, np.ndarray]:
    """All key pairs of the given fingerprints: the keys, and the row that each belongs to."""
    bits = fps.view(np.uint64)
    found = [golay((bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in SEGMENTS]
    keys, rows = [], []
    for pair, (x, y) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        (a, na), (b, nb) = found[x], found[y]
        for i in range(6):
            for j in range(6):
                use = np.flatnonzero((i < na) & (j < nb))
                keys.append(pair << 24 | a[use, i] << 12 | b[use, j])
                rows.append(use)
    return np.concatenate(keys), np.concatenate(rows)


def near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) <= max_bits


def links_in_runs(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints among rows with equal keys; ``keys`` is sorted.

    Short runs are compared pair by pair.  In a long run each fingerprint that
    is reached takes all close ones out of the rest, so a dense group costs
    little more than its size.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    a, b = [], []
    short = sizes <= _ALL_PAIRS
    left = np.repeat(np.where(short, starts + sizes, 0), sizes) - np.arange(len(keys)) - 1
    at = np.flatnonzero(left > 0)
    for step in range(1, _ALL_PAIRS):
        at = at[left[at] >= step]
        if not len(at):
            break
        hit = at[near(fps[at], fps[at + step], max_bits)]
        a.append(fps[hit])
        b.append(fps[hit + step])
    for first, size in zip(starts[~short], sizes[~short], strict=True):
        rest = np.unique(fps[first:first + size])
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                close = near(rest, np.full(1, one), max_bits)
                if close.any():
                    a.append(rest[close])
                    b.append(np.full(int(close.sum()), one))
                    reached.extend(rest[close].tolist())
                    rest = rest[~close]
    if not a:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)``, ``a > b``, that connect all fingerprints at most ``max_bits`` apart; ``distinct`` has ``fp``."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find fingerprints at most {MAX_BITS} bits apart")
    ship_package(distinct.sparkSession)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        golay = GolayKeys()
        for batch in batches:
            fps = batch.column("fp").to_numpy(zero_copy_only=False)
            for first in range(0, len(fps), 10_000):
                part = fps[first:first + 10_000]
                keys, rows = fuzzy_keys(part, golay)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(part[rows])], ["key", "fp"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held_fps = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        a, b, held = [], [], 0

        def take(keys: np.ndarray, fps: np.ndarray) -> None:
            nonlocal held
            x, y = links_in_runs(keys, fps, max_bits)
            a.append(x)
            b.append(y)
            held += len(x)

        def reduced() -> pa.RecordBatch:
            high, low = forest(np.concatenate(a), np.concatenate(b))
            return pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([held_keys, batch.column("key").to_numpy(zero_copy_only=False)])
            fps = np.concatenate([held_fps, batch.column("fp").to_numpy(zero_copy_only=False)])
            if not len(keys):
                continue
            open_run = np.searchsorted(keys, keys[-1])
            held_keys, held_fps = keys[open_run:], fps[open_run:]
            if open_run:
                take(keys[:open_run], fps[:open_run])
            if held > _HELD_LINKS:
                yield reduced()
                a, b, held = [], [], 0
        if len(held_keys):
            take(held_keys, held_fps)
        if held:
            yield reduced()

    keys = distinct.select("fp").mapInArrow(keyed, "key int, fp long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others, by at most ``max_bits`` differing bits.

    Returns ``(<id_col>, fingerprint, component_id)``, one row per input row:
    the fingerprint as 16 hex digits and the group's smallest id.  Null and
    empty texts have fingerprint zero and link like any other.  A null id never
    names a group unless the group has no other.  Repeated rows stay.
    """
    spark = df.sparkSession
    lake = Lake(spark)
    marked = lake.publish_and_read(fingerprints(df, id_col, text_col, shingle), "corpus/fingerprints")
    distinct = lake.publish_and_read(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "corpus/distinct_fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits), "corpus/fingerprint_links")
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left") \
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                            "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, over shingles of four words and four bits."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))


def keep_first_of_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                        max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the row with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat an id count as one document and stay or go together.  Rows
    without an id stay only if their group has no row with one.
    """
    groups = near_duplicates(df, id_col, text_col, shingle, max_bits)
    first = groups.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("kept id")).distinct()
    return df.join(first, df[id_col].eqNullSafe(first["kept id"]), "left_semi")
