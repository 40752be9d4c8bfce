"""Packing documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut at its length; what is packed then are
pieces of at most one sequence.  How many pieces have each length is all the
plan needs: a cutting-stock problem whose patterns say which lengths fill a
sequence.  Column generation solves its linear program: the program's prices
value each length, a knapsack by dynamic programming finds the patterns worth
most at those prices, and they enter the program until none pays.  Patterns are
used a whole number of times, the last place of each goes to the longest piece
that fits, the few pieces left are packed the same way, and each piece finds its place by its rank among the pieces of its length.

The plan's size depends on the sequence length, not on the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellake.llm.bpe import encoder_on_workers
from tessellake.llm.texts import text_chunks
from tessellake.session import ship_package
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
#: Steps that the linear program measures lengths in, at most.
STEPS = 128
_TOLERANCE = 1e-3
_RANK_BITS = 44


def token_pieces(df: DataFrame, id_col: str, text_col: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 path: str | None = None, keep_ids: bool = False, make_encoder: Callable | None = None) -> DataFrame:
    """Encode every text, end it with ``end_id``, and cut it into pieces of at most ``capacity`` ids.

    ``make_encoder`` gives tasks another encoder than that of the byte-level vocabulary at ``path``.  Columns: the id, ``start`` in the document, ``length``, ``ids_crc32``,
    ``doc_tokens`` and, if wanted, ``ids``.  An empty or null text is one
    piece that holds the end id alone.
    """
    make_encoder = make_encoder or encoder_on_workers(df.sparkSession, path)
    source = df.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                ids, bounds = encoder.encode(data, offsets)
                n = last - first
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                begins = bounds[:-1] + np.arange(n)
                tokens = np.diff(bounds) + 1
                pieces = -(-tokens // capacity)
                row = np.repeat(np.arange(n), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(tokens[row] - start, capacity)
                at = begins[row] + start
                spans = list(zip(at.tolist(), (at + length).tolist(), strict=True))
                columns = [batch.column("key").slice(first, n).take(pa.array(row)), pa.array(start), pa.array(length),
                           pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64()), pa.array(tokens[row])]
                if keep_ids:
                    columns.append(pa.array([ids[a:b].astype(np.int32) for a, b in spans], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(columns)])

    schema = f"key {source.schema['key'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    return source.mapInArrow(run, schema + (", ids array<int>" if keep_ids else "")).withColumnRenamed("key", id_col)


def best_fills(prices: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: the most that sizes 1, 2, ... at these prices are worth in each room, and the size to take first."""
    worth, take = np.zeros(room + 1), np.zeros(room + 1, dtype=np.int64)
    for r in range(1, room + 1):
        values = prices[:r] + worth[r - 1::-1][:len(prices[:r])]
        best = int(values.argmax())
        if values[best] > worth[r - 1]:
            worth[r], take[r] = values[best], best + 1
        else:
            worth[r] = worth[r - 1]
    return worth, take


def filling(take: np.ndarray, room: int) -> list[int]:
    """The sizes that a knapsack of this room holds."""
    sizes = []
    while room > 0:
        if take[room]:
            sizes.append(int(take[room]))
            room -= int(take[room])
        else:
            room -= 1
    return sizes


def solve_patterns(demand: np.ndarray, room: int) -> tuple[list[list[int]], np.ndarray]:
    """Patterns of sizes, and how often to use each, for the fewest sequences.

    ``demand[i]`` counts the pieces of size ``i + 1``.  Solves the linear
    program by column generation, up to one part in a thousand of the optimum.
    """
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return [], np.zeros(0)
    row = np.full(room + 1, -1)
    row[sizes] = np.arange(len(sizes))
    patterns = [[int(s)] * (room // int(s)) for s in sizes]
    copies = np.array([len(p) for p in patterns], dtype=float)
    inverse, used = np.diag(1 / copies), demand[sizes - 1] / copies
    for _ in range(4 * len(sizes)):
        duals = inverse.sum(axis=0)
        prices = np.full(room, -1.0)
        prices[sizes - 1] = duals
        worth, take = best_fills(prices, room)
        if worth[room] <= 1 + _TOLERANCE:
            break
        gain = duals + worth[room - sizes]
        entered = 0
        for i in np.argsort(-gain)[:32]:
            if gain[i] <= 1 + _TOLERANCE / 2:
                break
            pattern = [int(sizes[i]), *filling(take, room - int(sizes[i]))]
            at, count = np.unique(row[pattern], return_counts=True)
            if duals[at] @ count <= 1 + _TOLERANCE / 2:
                continue
            change = inverse[:, at] @ count
            falling = change > 1e-9
            if not falling.any():
                continue
            ratio = np.full(len(change), np.inf)
            ratio[falling] = used[falling] / change[falling]
            out = int(ratio.argmin())
            step = max(ratio[out], 0.0)
            used = np.maximum(used - step * change, 0)
            used[out] = step
            pivot = inverse[out] / change[out]
            inverse -= np.outer(change, pivot)
            inverse[out] = pivot
            patterns[out] = pattern
            duals = inverse.sum(axis=0)
            entered += 1
        if not entered:
            break
    return patterns, used


def _fill(left: np.ndarray, bounds: list[int], capacity: int) -> list[int]:
    """Lengths for one sequence: the longest piece within each bound, then the longest that still fit."""
    lengths, free, held = [], capacity, left.copy()
    for bound in [*bounds, *[capacity] * capacity]:
        some = np.flatnonzero(held[:min(bound, free) + 1])
        if not len(some):
            if bound == capacity:
                break
            continue
        lengths.append(int(some[-1]))
        held[some[-1]] -= 1
        free -= int(some[-1])
    return lengths


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> dict[str, np.ndarray]:
    """Places for all pieces, given how many have each length.

    Each entry places a run of equally long pieces: those of ``length`` ranked
    ``rank .. rank + count`` go to sequences ``sequence .. sequence + count``,
    all at ``offset``.  Entries come in order of length and rank.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    placed = np.zeros(capacity + 1, dtype=np.int64)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            runs.append((length, int(placed[length]), times, sequences, offset))
            placed[length] += times
            left[length] -= times
            offset += length
        sequences += times

    step = -(-capacity // STEPS)
    room = capacity // step
    size = -(-np.arange(capacity + 1) // step)
    if left[capacity]:
        place([capacity], int(left[capacity]))
    fits = size <= room
    demand = np.bincount(size[fits], left[fits], minlength=room + 1)[1:]
    patterns, used = solve_patterns(demand, room)
    for pattern, times in zip(patterns, np.floor(used + 1e-6).astype(np.int64).tolist(), strict=True):
        bounds = [min(s * step, capacity) for s in sorted(pattern, reverse=True)]
        while times > 0 and (lengths := _fill(left, bounds[:-1], capacity)):
            some, each = np.unique(lengths, return_counts=True)
            count = min(times, int((left[some] // each).min()))
            place(lengths, count)
            times -= count
    while lengths := _fill(left, [], capacity):  # what rounding left over
        some, each = np.unique(lengths, return_counts=True)
        place(lengths, int((left[some] // each).min()))
    runs.sort()
    columns = np.array(runs, dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "count", "sequence", "offset"), columns, strict=True))


def assign_sequences(pieces: DataFrame, order: list[str], capacity: int = CAPACITY, bucket_rows: int = 200_000,
                     plan: Callable[[dict[int, int], int], dict[str, np.ndarray]] = plan_sequences) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell pieces of one length apart.  Pieces that
    agree in all of them may change places.  Ranks are counted in buckets of
    about ``bucket_rows``, so one very common length is spread over many tasks.
    The pieces are read three times; pass a stored table.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    runs = spark.sparkContext.broadcast(plan(counts, capacity))
    buckets = max(1, sum(counts.values()) // bucket_rows)
    dealt = pieces.withColumn("piece bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = dealt.groupBy("length", "piece bucket").count().select("length", "piece bucket", F.coalesce(F.sum("count").over(
        Window.partitionBy("length").orderBy("piece bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier pieces"))
    within = F.row_number().over(Window.partitionBy("length", "piece bucket").orderBy(*order))
    ranked = dealt.withColumn("piece rank", within.cast("long")).join(before, ["length", "piece bucket"]) \
        .withColumn("piece rank", F.col("piece rank") - 1 + F.col("earlier pieces")).select(*pieces.columns, "piece rank")

    names = [*pieces.columns, "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = runs.value
        starts = table["length"] << _RANK_BITS | table["rank"]
        for batch in batches:
            rank = batch.column("piece rank").to_numpy(zero_copy_only=False)
            at = np.searchsorted(starts, batch.column("length").to_numpy(zero_copy_only=False) << _RANK_BITS | rank, side="right") - 1
            sequence = table["sequence"][at] + rank - table["rank"][at] if len(at) else at
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(table["offset"][at] if len(at) else at)],
                                             names)

    return ranked.mapInArrow(run, pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema)


def pack_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                   end_id: int = END_ID, path: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens.

    Returns one row per piece: those of :func:`token_pieces`, the sequence that
    holds it and its offset there.  Repeated rows are packed as often as they
    occur; an empty table gives no pieces.
    """
    pieces = Lake(df.sparkSession).publish_and_read(
        token_pieces(df, id_col, text_col, capacity, end_id, path, keep_ids), "corpus/pieces")
    return assign_sequences(pieces, [id_col, "start", "ids_crc32"], capacity)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]))
