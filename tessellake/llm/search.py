"""Exact top-k search by inner product with MaxScore pruning.

Each dimension is a query term, its posting list the rows whose component is
not zero.  A term can add no more to a score than its bound.  Terms are split:
the sum of the non-essential ones' bounds stays below the k-th best score so
far, so a row found in none of the essential postings cannot enter the result.
Essential postings are read in full; the other terms are added only for rows
that can still get in.  Rows are searched in shards and the shards' results
merged, so nothing but k rows for each query leaves a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellake.session import ship_package
from tessellake.sources.tables import read_table

SHARD_ROWS, BLOCK_ROWS = 8_192, 4_096
_FIRST_ROWS = 512
_PROBES = 8


def max_score(query: np.ndarray, postings: np.ndarray, ids: np.ndarray, highest: np.ndarray, lowest: np.ndarray,
              k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows for one query: ids and scores, best first, ties to the smaller id.

    ``postings`` holds one row per term and one column per candidate;
    ``highest`` and ``lowest`` are each term's extremes.  The candidate with id
    ``own`` takes no part.
    """
    n = len(ids)
    bounds = np.maximum(np.maximum(query * highest, query * lowest), 0)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    head = min(n, max(_FIRST_ROWS, 4 * k))
    best_ids, best = ids[:head], query @ postings[:, :head]
    if own is not None:
        best_ids, best = best_ids[ids[:head] != own], best[ids[:head] != own]
    if n > head:
        # Rows that cannot reach the k-th best score are left out; an equal score may still win by its id.
        floor = np.partition(best, len(best) - k)[len(best) - k] if len(best) >= k else -np.inf
        essential = int(np.count_nonzero(rest >= floor))
        essential = min(essential, len(order))
        terms = order[:essential]
        score = query[terms] @ postings[terms, head:]
        at = np.flatnonzero(score + rest[essential] >= floor)
        score = score[at]
        for first in range(essential, len(order), _PROBES):
            terms = order[first:first + _PROBES]
            score = score + query[terms] @ postings[np.ix_(terms, head + at)]
            keep = score + rest[min(first + _PROBES, len(order))] >= floor
            at, score = at[keep], score[keep]
        more = ids[head + at]
        if own is not None:
            more, score = more[more != own], score[more != own]
        best_ids, best = np.concatenate([best_ids, more]), np.concatenate([best, score])
    if len(best) > k:
        floor = np.partition(best, len(best) - k)[len(best) - k]
        best_ids, best = best_ids[best >= floor], best[best >= floor]
    top = np.lexsort((best_ids, -best))[:k]
    return best_ids[top], best[top]


def _matrix(column: pa.ChunkedArray, terms: int) -> np.ndarray:
    """Vectors of up to ``terms`` components as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), terms))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int, exclude_own: bool = True,
          shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers as
    doubles).  Returns ``query_id, rank, id, score``; fewer than ``k`` rows
    where there are fewer candidates.  With ``exclude_own`` a query never finds
    its own id.  Exact while scores stay below 2**53.  Repeated candidates each
    take a place; repeated queries count once.
    """
    ship_package(candidates.sparkSession)
    shards = max(1, -(-candidates.count() // shard_rows))
    queries = queries.dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // block_rows))
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", deal(blocks, 1)).select("id", "vector", "block", every(shards).alias("shard"))
    # Copies of one vector share no id, so they spread over the shards like other rows.
    held = candidates.withColumn("shard", deal(shards, 2)).select("id", "vector", "shard", every(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            terms = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max()) for t in (left, right))
            asked, rows = _matrix(left.column("vector"), terms), _matrix(right.column("vector"), terms)
            # Single precision is exact for these sums where they stay below 2**24.
            small = float(np.abs(asked).max(initial=0)) * float(np.abs(rows).max(initial=0)) * terms < 2**24
            kind = np.float32 if small else np.float64
            postings, ids = np.ascontiguousarray(rows.T, dtype=kind), right.column("id").to_numpy()
            highest, lowest = postings.max(axis=1), postings.min(axis=1)
            for one, query in zip(left.column("id").to_pylist(), asked.astype(kind), strict=True):
                best_ids, best = max_score(query, postings, ids, highest, lowest, k, one if exclude_own else None)
                found.append((np.full(len(best), one), best_ids, best))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=names)

    merged = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")) \
        .applyInArrow(search, "query_id long, id long, score double")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return merged.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "id", F.col("score").cast("long").alias("score"))


def embedding_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product, on whole 64ths, for every vector whose id is divisible by 20."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"]) \
        .filter(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & F.forall("embedding", finite)) \
        .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    return top_k(rows.filter("id % 20 = 0"), rows, 20).withColumnRenamed("id", "vec_id")
