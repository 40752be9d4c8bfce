"""Token counts of a corpus for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellake.llm.bpe import encoder_on_workers
from tessellake.llm.texts import text_chunks
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

_SPAN = 4096


def length_histogram(df: DataFrame, text_col: str = "text", path: str | None = None) -> DataFrame:
    """``(length, documents)``: how many texts encode to each number of tokens.  Null text counts as empty.

    Tasks send one row per length they met, not one per text.
    """
    make_encoder = encoder_on_workers(df.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, found = make_encoder(), np.zeros(1, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                _, bounds = encoder.encode(data, offsets)
                more = np.bincount(np.diff(bounds), minlength=len(found))
                more[:len(found)] += found
                found = more
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["length", "documents"])

    return df.select(F.col(text_col).cast("string")).mapInArrow(run, "length long, documents long") \
        .groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit, by sums over the lengths from there on.

    One row per length that occurs: ``documents`` of that length,
    ``documents_longer``, ``total_tokens`` of the corpus, ``truncated_tokens``
    (what is left when every document is cut to that length) and ``share``
    (documents no longer than it).  The smallest length whose share reaches q is
    the q-quantile; a limit between two rows leaves the truncated tokens of the
    row below plus ``documents_longer`` for each step beyond it.  An empty
    histogram gives no rows.
    """
    tokens = F.col("length") * F.col("documents")
    spans = histogram.withColumn("span", F.floor(F.col("length") / _SPAN))
    totals = spans.groupBy("span").agg(F.sum("documents").alias("span_documents"), F.sum(tokens).alias("span_tokens"))
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select(
        "span", F.coalesce(F.sum("span_documents").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("span_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("span_documents").over(every).alias("all_documents"), F.sum("span_tokens").over(every).alias("total_tokens"))
    above = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = spans.withColumns({"more_documents": F.coalesce(F.sum("documents").over(above), F.lit(0)),
                                "more_tokens": F.coalesce(F.sum(tokens).over(above), F.lit(0))}).join(totals, "span")
    longer = F.col("later_documents") + F.col("more_documents")
    return summed.select(
        "length", "documents", longer.alias("documents_longer"), "total_tokens",
        (F.col("total_tokens") - F.col("later_tokens") - F.col("more_tokens") + F.col("length") * longer).alias("truncated_tokens"),
        (1 - longer / F.col("all_documents")).alias("share"))


def document_context_limits(spark: SparkSession, root: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents for every context limit.

    The histogram is written first, since its two readers would each encode every text.
    """
    histogram = length_histogram(read_table(spark, root, "documents", ["text"]))
    return context_limits(Lake(spark).publish_and_read(histogram, "corpus/token_lengths"))
