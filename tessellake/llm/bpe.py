"""Byte-level BPE encoding and decoding of whole texts in batched merge rounds.

Spark deals the texts out; each task lays the texts of a chunk end to end,
splits them into pieces by character class, and looks each piece up by hash
among those it has encoded before.  The rest are encoded together: the symbols
of all of them stand in one flat array, and each round merges the lowest-ranked
pair of every piece, its rank found by binary search over the sorted pair keys.
The vocabulary (a few MB, whatever the corpus) is the only thing broadcast.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.llm.texts import span_hashes, symbol_values, text_chunks
from tessellake.session import ship_package
from tessellake.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
NEVER = np.int32(2**31 - 1)
_LETTER, _NUMBER, _OTHER, _SPACE, _SPECIAL, _EDGE = range(6)
_SPACES = (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")
_SPECIAL_CODE = 0x110000
_STATE: dict = {}


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> dict:
    """Arrays for merging and decoding, from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids, symbols = spec["model"]["vocab"], byte_symbols()
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [b""] * (max(*ids.values(), *special.values()) + 1)
    for token, i in ids.items():
        pieces[i] = bytes(symbols[c] for c in token)
    for token, i in special.items():
        pieces[i] = token.encode()
    single = np.zeros(256, dtype=np.int32)
    for c, b in symbols.items():
        single[b] = ids[c]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    return {"single": single, "keys": keys[order], "ranks": order.astype(np.int32),
            "made": np.array([ids[a + b] for a, b in merges], dtype=np.int32), "pieces": pieces, "special": special}


def character_classes() -> np.ndarray:
    """Class of each code point: letter, number, white space or other."""
    if "classes" not in _STATE:
        table = np.full(_SPECIAL_CODE + 1, _OTHER, dtype=np.uint8)
        everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for m in regex.finditer(pattern, everything):
                table[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
        table[0xD800:0xE000] = _OTHER
        table[list(_SPACES)] = _SPACE
        table[_SPECIAL_CODE] = _SPECIAL
        _STATE["classes"], _STATE["values"] = table, symbol_values(_SPECIAL_CODE + 1)
    return _STATE["classes"]


def split_pieces(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece starts: runs of one class with at most one space before, suffixes such as ``'s`` apart."""
    kind = character_classes()[codes]
    before, after = np.empty_like(kind), np.empty_like(kind)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[edges] = _EDGE
    after[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = _EDGE
    space = kind == _SPACE
    blank = np.zeros(len(codes), dtype=bool)
    blank[1:] = codes[:-1] == 32
    blank[edges] = False
    joined = blank & (kind < _SPACE)
    start = np.where(space, (before != _SPACE) | (after < _SPACE) | (after == _SPECIAL), (before != kind) & ~joined)
    start |= kind == _SPECIAL
    # A final space before a special token is the end of its stretch of text, not a prefix.
    start[space & (after == _SPECIAL) & (before == _SPACE)] = False
    quotes = np.flatnonzero((codes == 39) & start & (after == _LETTER))
    for suffix in _SUFFIXES:
        at = quotes[quotes + len(suffix) < len(codes)]
        for i, c in enumerate(suffix, 1):
            at = at[(codes[at + i] == ord(c)) & (before[at + i] != _EDGE)]
        start[at + 1] = False
        beyond = at + 1 + len(suffix)
        start[beyond[beyond < len(codes)]] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes and decodes with one vocabulary, keeping the ids of pieces seen before, in bounded memory."""

    SLOTS = 21
    POOL = 16_000_000

    def __init__(self, vocabulary: dict):
        self.v = vocabulary
        self.special = next(iter(vocabulary["special"]), None)
        self.text_ids = [str(i) for i in range(len(vocabulary["pieces"]))]
        self._forget()

    def _forget(self) -> None:
        self.seen = np.zeros(1 << self.SLOTS, dtype=np.uint64)
        self.where = np.zeros(1 << self.SLOTS, dtype=np.int64)
        self.pool, self.used = np.zeros(1 << 20, dtype=np.int32), 0

    def _keep(self, ids: np.ndarray) -> int:
        at, self.used = self.used, self.used + len(ids)
        if self.used > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), self.used), dtype=np.int32)])
        self.pool[at:self.used] = ids
        return at

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbours, by binary search; ``NEVER`` for a pair that does not merge."""
        keys = self.v["keys"]
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(keys, wanted)
        at[at == len(keys)] = 0
        return np.where(keys[at] == wanted, self.v["ranks"][at], NEVER)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over many pieces at once.  Returns the ids of all pieces in order, and their counts."""
        piece = np.arange(len(lengths))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NEVER, dtype=np.int32)
        last = np.cumsum(lengths) - 1
        if len(symbols) > 1:
            rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
        rank[last] = NEVER
        while len(piece):
            first = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(rank, first)
            over = lowest == NEVER
            if over.any():
                gone = np.repeat(over, lengths)
                done.append((piece[over], lengths[over], symbols[gone]))
                symbols, rank = symbols[~gone], rank[~gone]
                piece, lengths, lowest = piece[~over], lengths[~over], lowest[~over]
                if not len(piece):
                    break
                first = np.cumsum(lengths) - lengths
            hit = rank == np.repeat(lowest, lengths)
            at = np.flatnonzero(hit)
            close = np.diff(at) == 1
            if close.any():  # as in "aaa": pairs overlap, and the leftmost goes first
                run = np.concatenate([[True], ~close])
                place = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
                at = at[place % 2 == 0]
            symbols[at] = self.v["made"][rank[at]]
            rank[at] = rank[at + 1]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            lost = np.add.reduceat(~keep, first, dtype=np.int64)
            symbols, rank = symbols[keep], rank[keep]
            lengths = lengths - lost
            now = at - np.arange(len(at))
            tail = np.zeros(len(symbols), dtype=bool)
            tail[np.cumsum(lengths) - 1] = True
            redo = now[~tail[now]]
            rank[now[tail[now]]] = NEVER
            rank[redo] = self.ranks(symbols[redo], symbols[redo + 1])
            ahead = now[now > 0] - 1
            ahead = ahead[~tail[ahead]]
            rank[ahead] = self.ranks(symbols[ahead], symbols[ahead + 1])
        if not done:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        piece, counts, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(piece)
        return ids[spread(np.cumsum(counts)[order] - counts[order], counts[order])], counts[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's ids begin (one more entry at the end).

        ``data`` and ``offsets`` are as :func:`text_chunks` gives them.
        """
        if self.used > self.POOL:
            self._forget()
        raw = data.tobytes()
        codes, bounds = self._codes(raw, data, offsets)
        if not len(codes):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        starts = split_pieces(codes, bounds)
        ends = np.append(starts[1:], len(codes))
        hashes = span_hashes(_STATE["values"][codes], starts, ends)
        slots = (hashes >> np.uint64(64 - self.SLOTS)).astype(np.int64)
        where = self.where[slots]
        new = np.flatnonzero(self.seen[slots] != hashes)
        if len(new):
            _, pick, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            pick = new[pick]
            ids, counts = self._encode_pieces(codes, starts[pick], ends[pick])
            found = (self._keep(ids) + np.cumsum(counts) - counts) << 24 | counts
            self.seen[slots[pick]], self.where[slots[pick]] = hashes[pick], found
            where[new] = found[back]
        counts = where & 0xFFFFFF
        ids = self.pool[spread(where >> 24, counts)]
        total = np.zeros(len(counts) + 1, dtype=np.int64)
        np.cumsum(counts, out=total[1:])
        return ids, total[np.searchsorted(starts, bounds)]

    def _codes(self, raw: bytes, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code points of all texts; each special token in them is one code of its own."""
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        leads = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
        bounds = leads[offsets]
        if self.special and self.special.encode() in raw:
            word, at = self.special.encode(), []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                while (a := raw.find(word, a, b)) >= 0:
                    at.append(a)
                    a += len(word)
            if at:
                codes, keep, at = codes.copy(), np.ones(len(codes), dtype=bool), leads[np.array(at)]
                codes[at] = _SPECIAL_CODE
                for i in range(1, len(self.special)):
                    keep[at + i] = False
                bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
                codes = codes[keep]
        return codes, bounds

    def _encode_pieces(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts
        picked = codes[spread(starts, sizes)]
        special = picked == _SPECIAL_CODE
        width = 1 + (picked > 0x7F) + (picked > 0x7FF) + ((picked > 0xFFFF) & ~special)
        raw = np.where(special, 0, picked).astype(np.uint32).tobytes().decode("utf-32-le").encode("utf-8") \
            if special.any() else picked.tobytes().decode("utf-32-le").encode("utf-8")
        if special.any():
            width[special] = 1
        total = np.concatenate([[0], np.cumsum(width)])
        edge = np.concatenate([[0], np.cumsum(sizes)])
        lengths = total[edge[1:]] - total[edge[:-1]]
        ids, counts = self.merge(self.v["single"][np.frombuffer(raw, dtype=np.uint8)], lengths)
        if special.any():
            own = np.flatnonzero(codes[starts] == _SPECIAL_CODE)
            ids[(np.cumsum(counts) - counts)[own]] = self.v["special"][self.special]
        return ids, counts

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.v["pieces"].__getitem__, ids.tolist())).decode("utf-8", "replace")


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + count`` of each span, end to end."""
    begin = np.cumsum(counts) - counts
    return np.repeat(starts - begin, counts) + np.arange(int(counts.sum()))


def encoder_on_workers(spark: SparkSession, path: str | None = None) -> Callable[[], Encoder]:
    """A function for tasks that returns their process's encoder, made on first use from a broadcast vocabulary."""
    ship_package(spark)
    vocabulary = read_vocabulary(vocabulary_path(path))
    key = zlib.crc32(b"\n".join(vocabulary["pieces"]), zlib.crc32(vocabulary["keys"].tobytes()))
    shared = spark.sparkContext.broadcast(vocabulary)

    def encoder() -> Encoder:
        if _STATE.get("key") != key:
            _STATE["encoder"], _STATE["key"] = Encoder(shared.value), key
        return _STATE["encoder"]

    return encoder


def encode_documents(df: DataFrame, id_col: str, text_col: str, path: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``(<id_col>, ids array<int>, decoded string)``, one row per input
    row.  A null text counts as empty and gives no ids.  Repeated rows stay.
    """
    return _mapped(df, id_col, text_col, path, "ids array<int>, decoded string", _encoded)


def token_digests(df: DataFrame, id_col: str, text_col: str, path: str | None = None) -> DataFrame:
    """The same work, returning digests in place of ids and text.

    Columns: the id, ``n_tokens``, SHA-256 of the decimal ids joined by commas,
    and SHA-256 of the decoded text in UTF-8.
    """
    return _mapped(df, id_col, text_col, path, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _mapped(df: DataFrame, id_col: str, text_col: str, path: str | None, columns: str, make) -> DataFrame:
    make_encoder = encoder_on_workers(df.sparkSession, path)
    source = df.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                ids, bounds = encoder.encode(data, offsets)
                parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, last - first), *make(encoder, parts)],
                                                 ["key", *(c.split()[0] for c in columns.split(", "))])

    return source.mapInArrow(run, f"key {kind}, {columns}").withColumnRenamed("key", id_col)


def _encoded(encoder: Encoder, parts: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array(parts, type=pa.list_(pa.int32())), pa.array([encoder.decode(p) for p in parts])]


def _digests(encoder: Encoder, parts: list[np.ndarray]) -> list[pa.Array]:
    joined = (",".join(map(encoder.text_ids.__getitem__, p.tolist())) for p in parts)
    return [pa.array([len(p) for p in parts], type=pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in joined]),
            pa.array([hashlib.sha256(encoder.decode(p).encode()).hexdigest() for p in parts])]


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    return token_digests(read_table(spark, root, "documents", ["doc_id", "text"]), "doc_id", "text")
