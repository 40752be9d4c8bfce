"""Best-fit packing of whole documents, planned on their length histogram.

A pattern is a few lengths that fill a sequence together.  All patterns of up
to four documents are listed in coarse steps of length, and non-negative least
squares finds how often to use each so that together they need the pieces that
the histogram has.  The counts are rounded down; what is left over goes, longest
first, where it leaves the least room, in sequences begun by patterns or new ones.
Each piece then finds its place by its rank among the pieces of its length.

The plan's size depends on the sequence length, not on the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessellake.llm.bpe import spread
from tessellake.llm.packing import END_ID, assign_sequences, token_pieces
from tessellake.llm.texts import FOLDED_VALUES, IS_SPACE, span_hashes
from tessellake.session import ship_package
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

CAPACITY = 4096
VOCABULARY_FILE = "word_bpe_49k.json"
#: Steps that patterns measure lengths in, and the most documents in one.
STEPS, FEW = 64, 4
_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: ASCII characters that no rule of the tokenizer joins with a letter after them; an apostrophe does in "it's".
_IS_APART = np.array([32 < b < 128 and b != 39 and not chr(b).isalpha() for b in range(256)])
_STATE: dict = {}


def split_words(data: np.ndarray, offsets: np.ndarray, at_white_space: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans that the tokenizer encodes one by one: words, and the punctuation or digits beside them.

    ``at_white_space`` cuts nowhere else.
    """
    kept = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge[1:-1] |= ~(kept[:-1] & kept[1:])
    if not at_white_space:
        letter, apart = _IS_LETTER[data], _IS_APART[data]
        edge[1:-1] |= letter[:-1] & (apart[1:] | (data[1:] == 39)) | apart[:-1] & letter[1:]
    return np.flatnonzero(kept & edge[:-1]), np.flatnonzero(kept & edge[1:]) + 1


class WordEncoder:
    """Token ids of whole texts with a tokenizer that drops white space and case, so that every word is encoded on its own, and once.

    Words seen before are kept, up to ``WORDS`` of them.
    """

    WORDS = 1_000_000

    def __init__(self, specification: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(specification)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.seen: dict[int, list[int]] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one more entry at the end)."""
        raw = data.tobytes()
        starts, ends = split_words(data, offsets, any(token in raw for token in self.special))
        if not len(starts):
            return np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
        hashes, first, back = np.unique(span_hashes(FOLDED_VALUES[data], starts, ends), return_index=True, return_inverse=True)
        if len(self.seen) > self.WORDS:
            self.seen.clear()
        keys = hashes.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.seen]
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
        encoded = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in spans], add_special_tokens=False)
        self.seen.update(zip((keys[i] for i in new), (e.ids for e in encoded), strict=True))
        parts = [self.seen[h] for h in keys]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        flat = np.fromiter(chain.from_iterable(parts), np.int64, int(counts.sum()))
        total = np.concatenate([[0], np.cumsum(counts[back])])
        return flat[spread((np.cumsum(counts) - counts)[back], counts[back])], total[np.searchsorted(starts, offsets)]


def word_encoder_on_workers(spark: SparkSession, path: str | None = None) -> Callable[[], WordEncoder]:
    """A function for tasks that returns their process's encoder, made on first use from the broadcast tokenizer file."""
    ship_package(spark)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        specification = f.read()
    key, shared = zlib.crc32(specification.encode()), spark.sparkContext.broadcast(specification)

    def encoder() -> WordEncoder:
        if _STATE.get("key") != key:
            _STATE["encoder"], _STATE["key"] = WordEncoder(shared.value), key
        return _STATE["encoder"]

    return encoder


def full_patterns(room: int, few: int = FEW, longest: int | None = None) -> list[list[int]]:
    """All ways to fill ``room`` with at most ``few`` whole sizes, each no larger than the one before."""
    if not room:
        return [[]]
    if not few:
        return []
    longest = min(room, longest or room)
    return [[size, *rest] for size in range(longest, -(-room // few) - 1, -1) for rest in full_patterns(room - size, few - 1, size)]


def fit_counts(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each column of ``patterns`` to come closest to ``wanted``."""
    counts = np.zeros(patterns.shape[1])
    used: list[int] = []
    small = 1e-9 * max(1.0, float(np.abs(patterns.T @ wanted).max(initial=0)))
    for _ in range(4 * len(wanted)):
        gain = patterns.T @ (wanted - patterns @ counts)
        gain[used] = 0
        best = int(gain.argmax())
        if gain[best] <= small:
            break
        used.append(best)
        while used:
            free = np.linalg.lstsq(patterns[:, used], wanted, rcond=None)[0]
            if free.min() > 0:
                counts[used] = free
                break
            # Go towards the free solution until the first count reaches zero, and leave that pattern out.
            now = counts[used]
            falling = free <= 0
            step = (now[falling] / np.maximum(now[falling] - free[falling], 1e-300)).min()
            now = now + step * (free - now)
            gone = falling & (now <= 1e-9 * max(1.0, now.max()))
            gone[np.flatnonzero(falling)[now[falling].argmin()]] = True
            counts[used] = np.where(gone, 0, now)
            used = [u for u, g in zip(used, gone, strict=True) if not g]
    return counts


class _Plan:
    """Sequences begun so far: what is left to place of each length, and how much room each group of sequences has."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        self.left[list(counts)] = list(counts.values())
        self.placed = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[tuple[int, int]]] = {}  # room -> groups of (first sequence, count)
        self.runs: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, count: int, sequence: int, room: int) -> int:
        """Place one piece of this length in each of ``count`` sequences that have ``room``.  Returns the room left."""
        self.runs.append((length, int(self.placed[length]), count, sequence, self.capacity - room))
        self.placed[length] += count
        self.left[length] -= count
        return room - length

    def begin(self, lengths: list[int], count: int) -> None:
        """Begin ``count`` sequences with a piece of each of these lengths."""
        room = self.capacity
        for length in lengths:
            room = self.put(length, count, self.sequences, room)
        if room:
            self.open.setdefault(room, []).append((self.sequences, count))
        self.sequences += count

    def follow(self, pattern: list[int], times: int, step: int) -> None:
        """Begin up to ``times`` sequences by a pattern, with the longest piece of each size and, last, the longest that fits."""
        while times > 0:
            lengths, held, room = [], self.left.copy(), self.capacity
            for i, size in enumerate(pattern):
                low, high = (1, room) if i == len(pattern) - 1 else ((size - 1) * step + 1, min(size * step, room))
                some = np.flatnonzero(held[low:high + 1])
                if not len(some):
                    break
                lengths.append(low + int(some[-1]))
                held[lengths[-1]] -= 1
                room -= lengths[-1]
            if len(lengths) < len(pattern):
                return
            some, each = np.unique(lengths, return_counts=True)
            count = min(times, int((self.left[some] // each).min()))
            self.begin(lengths, count)
            times -= count

    def best_fit(self) -> None:
        """Place all other pieces, longest first, each where it leaves the least room."""
        for length in np.flatnonzero(self.left)[::-1].tolist():
            for room in sorted(r for r in self.open if r >= length):
                groups = self.open.pop(room)
                while groups and self.left[length]:
                    sequence, count = groups.pop()
                    fill = min(room // length, -(-int(self.left[length]) // count))
                    taken = min(count, int(self.left[length]) // fill)
                    rest = room
                    for _ in range(fill):
                        rest = self.put(length, taken, sequence, rest)
                    if rest:
                        self.open.setdefault(rest, []).append((sequence, taken))
                    if taken < count:
                        groups.append((sequence + taken, count - taken))
                if groups:
                    self.open.setdefault(room, []).extend(groups)
                if not self.left[length]:
                    break
            each = self.capacity // length
            if self.left[length] >= each:
                self.begin([length] * each, int(self.left[length]) // each)
            if self.left[length]:
                self.begin([length] * int(self.left[length]), 1)


def plan_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> dict[str, np.ndarray]:
    """Places for all pieces, given how many have each length, as runs of equally long ones.

    Pieces of ``length`` ranked ``rank .. rank + count`` go to sequences
    ``sequence .. sequence + count``, all at ``offset``.  Ordered by length and rank.
    """
    plan = _Plan(counts, capacity)
    step = -(-capacity // STEPS)
    room = capacity // step
    sizes = -(-np.arange(capacity + 1) // step)
    wanted = np.bincount(sizes, plan.left, minlength=room + 1)[1:room + 1]
    patterns = [p for p in full_patterns(room) if all(wanted[s - 1] for s in p)]
    if patterns:
        needs = np.zeros((room, len(patterns)))
        for i, pattern in enumerate(patterns):
            np.add.at(needs[:, i], np.array(pattern) - 1, 1)
        weight = np.arange(1, room + 1)  # a long piece left over costs more than a short one
        times = np.floor(fit_counts(needs * weight[:, None], wanted * weight) + 1e-6).astype(np.int64)
        for i in np.flatnonzero(times).tolist():
            plan.follow(patterns[i], int(times[i]), step)
    plan.best_fit()
    columns = np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "count", "sequence", "offset"), columns, strict=True))


def pack_whole_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                         end_id: int = END_ID, path: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Pack all texts into few sequences of at most ``capacity`` tokens, cutting only those longer than that.

    Returns one row per piece: the id, ``piece`` (from 0), and what
    :func:`token_pieces` and :func:`assign_sequences` say of it.  A null or
    empty text is one piece that holds the end id alone.  Repeated rows are packed
    as often as they occur; an empty table gives no pieces.  Texts may have any length.
    """
    spark = df.sparkSession
    pieces = Lake(spark).publish_and_read(
        token_pieces(df, id_col, text_col, capacity, end_id, keep_ids=keep_ids, make_encoder=word_encoder_on_workers(spark, path)),
        "corpus/whole_pieces")
    packed = assign_sequences(pieces, [id_col, "start", "ids_crc32"], capacity, plan=plan_patterns)
    return packed.select(id_col, F.floor(F.col("start") / capacity).cast("int").alias("piece"), *[c for c in packed.columns if c != id_col])


def document_pattern_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each document or piece of one goes in sequences of 4096 tokens."""
    return pack_whole_documents(read_table(spark, root, "documents", ["doc_id", "text"]))
