"""Hard negatives for contrastive training, from exact scores.

An anchor's positives are the rows of its own label that score highest with it;
hard negatives are rows of other labels that score nearly as high as a
positive.  Scores are inner products of whole numbers, computed exactly on
single-precision matrix products: each matrix is taken modulo several small
primes, so no sum leaves the range in which single precision is exact, and the
Chinese remainder theorem gives back the signed score.

Anchors are dealt into blocks and all rows into shards; every block meets every
shard once for the positives and once for the negatives, and only the best few
rows of an anchor leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellake.session import ship_package

SHARD_ROWS, BLOCK_ROWS = 8_192, 4_096
_STRIPE = 256  # anchors whose scores with a shard are in memory at a time
_EXACT = 2**24  # single precision holds every whole number up to here


def moduli(terms: int, bound: int) -> list[int]:
    """The fewest large primes that tell all scores from ``-bound`` to ``bound`` apart.

    Sums of ``terms`` products of their residues stay exact in single precision.
    """
    half = math.isqrt(_EXACT // max(terms, 1))
    found, p = [], 2 * half + 1
    while math.prod(found) <= 2 * bound:
        if p < 3:
            raise ValueError(f"no set of primes covers scores of {bound} over {terms} terms")
        if all(p % d for d in range(3, math.isqrt(p) + 1, 2)):
            found.append(p)
        p -= 2
    return found


def _residues(values: np.ndarray, p: int) -> np.ndarray:
    """The representatives nearest to zero."""
    return values - p * np.rint(values / p)


def exact_products(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Inner products of all rows of ``left`` with all of ``right``, for a stripe of ``left`` at a time.

    Both hold whole numbers.  Yields each stripe's first row and its scores.
    """
    bound = left.shape[1] * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    if bound >= 2**52:
        raise ValueError(f"scores may reach {bound}; up to 2**52 are exact")
    primes = moduli(left.shape[1], bound)
    parts = [(_residues(left, p).astype(np.float32), np.ascontiguousarray(_residues(right, p).T, dtype=np.float32)) for p in primes]
    for first in range(0, len(left), _STRIPE):
        digits: list[np.ndarray] = []
        score, weight = np.zeros((len(left[first:first + _STRIPE]), len(right)), dtype=np.int64), 1
        for p, (a, b) in zip(primes, parts, strict=True):
            digit = _residues((a[first:first + _STRIPE] @ b).astype(np.float64), p)
            for q, lower in zip(primes, digits, strict=False):
                digit = _residues((digit - lower) * pow(q, -1, p), p)
            digits.append(digit)
            score += digit.astype(np.int64) * weight
            weight *= p
        yield first, score


def _vectors(table: pa.Table) -> np.ndarray:
    lists = table.column("vector").combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _same_width(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(left.shape[1], right.shape[1], 1)
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))


def _best_of_label(k: int):
    """For each anchor of a block, the ``k`` rows of its label in a shard that score highest."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            asked, held = _same_width(_vectors(anchors), _vectors(rows))
            asked_ids, ids = anchors.column("id").to_numpy(), rows.column("id").to_numpy()
            asked_labels, labels = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
            for label in np.unique(asked_labels):
                own, same = np.flatnonzero(asked_labels == label), np.flatnonzero(labels == label)
                if not len(same):
                    continue
                for first, scores in exact_products(asked[own], held[same]):
                    for anchor, score in zip(asked_ids[own[first:first + _STRIPE]].tolist(), scores, strict=True):
                        order = np.argsort(-score, kind="stable")  # rows stand by id, so ties go to the smaller
                        order = order[ids[same[order]] != anchor][:k]
                        found.append((np.full(len(order), anchor), ids[same[order]], score[order]))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["anchor_id", "positive_id", "positive_score"])
    return search


def _below_positives(k: int, lowest: int, highest: int):
    """For each anchor and positive, the ``k`` best rows of other labels in a shard within the positive's window."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            asked, held = _same_width(_vectors(anchors), _vectors(rows))
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            wanted = list(zip(*(anchors.column(c).to_pylist() for c in ("id", "label", "positives")), strict=True))
            for first, scores in exact_products(asked, held):
                for (anchor, label, positives), score in zip(wanted[first:first + _STRIPE], scores, strict=True):
                    other = np.flatnonzero(labels != label)
                    other = other[np.argsort(-score[other], kind="stable")]
                    ranked = score[other]
                    for positive in positives:
                        top = positive["positive_score"]
                        # Floor division keeps the limits whole: 100 * s <= highest * top just where s <= highest * top // 100.
                        begin = int(np.searchsorted(-ranked, -(highest * top // 100)))
                        end = int(np.searchsorted(-ranked, (-lowest * top) // 100, side="right"))
                        picked = slice(begin, max(begin, min(begin + k, end)))
                        n = len(ranked[picked])
                        found.append((np.full(n, anchor), np.full(n, positive["positive_id"]), ids[other[picked]], np.full(n, top), ranked[picked]))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)],
                        names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return search


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100,
                   shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``rows`` has ``id`` and ``label`` (whole numbers) and ``vector`` (array of
    whole numbers as doubles); other columns are ignored.  ``is_anchor`` picks
    the anchors by these columns.  An anchor's positives are the ``positives`` other
    rows of its label with the highest inner product.  For each, the result
    has the ``negatives`` highest rows of other labels whose score lies between
    ``lowest`` and ``highest`` percent of the positive's, ranked from 1.
    Ties go to the smaller id.

    Rows with a null in one of the three columns take no part.  Shorter
    vectors end in zeros.  Rows that repeat an id each take a place, but never
    as a partner of that id; a repeated anchor counts once, by its smallest label and
    vector.  An anchor without positives, or a positive without rows in its
    window, gives no rows, nor does an empty table.
    """
    ship_package(rows.sparkSession)
    rows = rows.filter("id is not null and label is not null and vector is not null").select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    anchors = rows.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.*")
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-anchors.count() // block_rows))
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Fresh names for every meeting: the anchors of the second come from rows of the first.
    held = lambda: rows.select(*[F.col(c).alias(c) for c in rows.columns], deal(shards, 2).alias("shard"), every(blocks).alias("block"))
    meet = lambda asked, search, schema: asked.withColumn("block", deal(blocks, 1)).select("*", every(shards).alias("shard")) \
        .groupBy("shard", "block").cogroup(held().groupBy("shard", "block")).applyInArrow(search, schema)
    best = lambda df, by, score, tie, k: df.withColumn("rank", F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc(score), tie))).filter(F.col("rank") <= k)

    near = meet(anchors, _best_of_label(positives), "anchor_id long, positive_id long, positive_score long")
    near = best(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")) \
        .agg(F.collect_list(F.struct("positive_id", "positive_score", "rank")).alias("positives"))
    hard = meet(anchors.join(near, "id"), _below_positives(negatives, lowest, highest),
                "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
