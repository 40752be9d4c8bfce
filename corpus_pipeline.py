"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)`` and
returns a table with the columns of ``documents``, without the rows that it
rejects; the last returns where each piece of the remaining documents goes.
:func:`run` writes every step's result to the shared folder and goes on from
there, so a lost executor costs one step's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessellake.llm import packing, quality, simhash, toxicity
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.filter_by_rules(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    return toxicity.remove_toxic(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first_of_group(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the raw documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = Lake(spark).publish_and_read(stage(spark, docs, root), f"corpus/stages/{name}")
    return docs
