"""Merkle manifest of a dataset: one root digest, and a witness for every row.

Rows are leaves.  Each source has a tree of its own, whose top nodes are the
leaves of the root's tree.  A tree grows by appending: an appended node hangs on the open
subtree of its level with a partial witness, which takes in every sibling that
is finished later; :data:`FAN_OUT` finished siblings become a node and are
appended one level up.  Spark cuts each tree into aligned blocks of ``FAN_OUT ** 2``
leaves, appends every block on its own, and then treats the block's top as one more
append, until each tree has one node.  A source with most of the rows is thus
many blocks.

Partial witnesses are long (30 digests a leaf), so they are rebuilt from the stored blocks once the
nodes above are known, and never written themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellake.session import ship_package
from tessellake.sources.lake import Lake

FAN_OUT = 16
_BLOCK = FAN_OUT ** 2
_PART_BITS = 33  # of monotonically_increasing_id(): the partition stands above these
_WITNESS = "array<struct<before:string,after:string>>"


class Block:
    """Consecutive nodes of one tree, appended one by one and closed after ``levels`` levels."""

    def __init__(self, levels: int):
        self.open: list[list[tuple[str, list[str], list]]] = [[] for _ in range(levels)]
        self.witnesses: list[list[tuple[list[str], list[str]]]] = []
        self.top = ""

    def append(self, leaf: str) -> None:
        """Add a leaf.  Its witness is complete once the block is closed."""
        self.witnesses.append([])
        self._add(leaf, self.witnesses[-1:], 0)

    def _add(self, node: str, below: list, level: int) -> None:
        if level == len(self.open):
            self.top = node
            return
        siblings = self.open[level]
        for _, later, _ in siblings:
            later.append(node)
        step = ([digest for digest, _, _ in siblings], [])
        for witness in below:
            witness.append(step)
        siblings.append((node, step[1], below))
        if len(siblings) == FAN_OUT:
            self._finish(level)

    def _finish(self, level: int) -> None:
        siblings, self.open[level] = self.open[level], []
        below = [witness for _, _, some in siblings for witness in some]
        self._add(sha256("".join(digest for digest, _, _ in siblings).encode()).hexdigest(), below, level + 1)

    def close(self) -> None:
        """Finish every subtree that is still open, from the lowest."""
        for level, siblings in enumerate(self.open):
            if siblings:
                self._finish(level)


def _closed(column: pa.Array, levels: pa.Array) -> Iterator[Block]:
    for leaves, height in zip(column, levels.to_pylist(), strict=True):
        block = Block(height)
        for leaf in leaves.as_py():
            block.append(leaf)
        block.close()
        yield block


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top node of every block."""
    for batch in batches:
        tops = [block.top for block in _closed(batch.column("nodes"), batch.column("levels"))]
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), batch.column("size"), pa.array(tops, pa.string())],
                                         ["tree", "position", "size", "node"])


def _with_witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every block with the witnesses that its nodes have inside it."""
    kind = pa.list_(pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
    for batch in batches:
        for first in range(0, batch.num_rows, 16):  # witnesses are 30 times as long as the leaves
            some = batch.slice(first, 16)
            found = [[[{"before": "".join(a), "after": "".join(b)} for a, b in witness] for witness in block.witnesses]
                     for block in _closed(some.column("nodes"), some.column("levels"))]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(found, kind)], [*some.schema.names, "witnesses"])


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """Add each row's ``position`` in its ``tree``, by ``key`` and ``node``, from 0, and the tree's ``size``.

    Rows are sorted over all partitions and stored with their place, so a
    large tree is counted by many tasks.
    """
    order = ["tree", "key", "node"]
    stored = Lake(rows.sparkSession).publish_and_read(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), name)
    stored = stored.withColumn("part", F.shiftright("place", _PART_BITS))
    tree = Window.partitionBy("tree")
    runs = stored.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", "first", F.sum("n").over(tree).alias("size"),
        F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return stored.join(runs, ["tree", "part"]).withColumn("position", F.col("place") - F.col("first") + F.col("earlier")) \
        .drop("part", "place", "first", "earlier")


def _up_to_root(nodes: DataFrame, largest: int, top: bool) -> DataFrame:
    """Add ``witness``, ``subroot`` and ``root`` to the nodes of all trees.

    ``largest`` is the greatest number of nodes of one tree.  ``top`` says that
    there is one tree only, that of the root.
    """
    spark = nodes.sparkSession
    if largest <= 1:
        if top:
            return nodes.withColumn("witness", F.array().cast(_WITNESS)).withColumn("subroot", F.col("node")).withColumn("root", F.col("node"))
        lone = nodes.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node")
        ranked = _numbered(lone, "corpus/manifest/subroots")
        joined = _up_to_root(ranked, ranked.count(), True)
        return joined.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("position"), "witness", F.col("node").alias("subroot"), "root")
    member = F.struct("position", *[c for c in nodes.columns if c not in ("tree", "position", "size")])
    blocks = Lake(spark).publish_and_read(
        nodes.groupBy("tree", F.floor(F.col("position") / _BLOCK).alias("block"), "size")
        .agg(F.sort_array(F.collect_list(member)).alias("members")), "corpus/manifest/blocks") \
        .withColumn("nodes", F.col("members.node")) \
        .withColumn("levels", F.when(F.col("size") <= 1, 0).when(F.col("size") <= FAN_OUT, 1).otherwise(2))
    tops = blocks.select("tree", "block", F.ceil(F.col("size") / _BLOCK).alias("size"), "nodes", "levels") \
        .mapInArrow(_tops, "tree string, position long, size long, node string")
    above = _up_to_root(tops, -(-largest // _BLOCK), top).select(
        "tree", F.col("position").alias("block"), F.col("witness").alias("upper"), "subroot", "root")
    joined = blocks.join(above, ["tree", "block"])
    inside = joined.mapInArrow(_with_witnesses, joined.select("*", F.array().cast(f"array<{_WITNESS}>").alias("witnesses")).schema)
    each = inside.select("tree", "size", "upper", "subroot", "root", F.explode(F.arrays_zip("members", "witnesses")).alias("one"))
    return each.select("tree", "size", "one.members.*", F.concat("one.witnesses", "upper").alias("witness"), "subroot", "root")


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def dataset_manifest(df: DataFrame, fields: list[str], id_col: str = "doc_id", source_col: str = "source",
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """Digest every row and prove that it belongs to the dataset.

    Returns one row per input row: the id, ``leaf``, its source's ``subroot``,
    the ``root``, and ``witness``, the siblings that stand before and after it
    on each level from the leaf up.  ``extra`` adds short values computed from
    the row.  A null source is a source of its own and comes first; rows without an id come
    first in their source; equal ids are ordered by leaf.  Texts may have any length.  An empty table gives no rows.
    """
    ship_package(df.sparkSession)
    source = F.col(source_col).cast("string")
    extra = extra or {}
    leaves = df.select(F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("tree"), F.col(id_col).alias("key"),
                       leaf_digest([F.col(c) for c in fields]).alias("node"), F.struct(F.lit(1), *[c.alias(n) for n, c in extra.items()]).alias("more"))
    numbered = _numbered(leaves, "corpus/manifest/leaves")
    largest = numbered.agg(F.max("size")).first()[0] or 0
    # Even if every source has one row, the sources still have to meet in the root.
    return _up_to_root(numbered, max(largest, 2), False).select(
        F.col("key").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "witness", *[f"more.{n}" for n in extra])


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
