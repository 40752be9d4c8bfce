"""Raw table access.

Every job receives ``root``, a folder (local path or any Hadoop URI) that holds
one Parquet dataset per raw table, named ``<table>.parquet``.  Reads always go
through :func:`read_table` so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one raw table; ``columns`` prunes the read schema at the source."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text lines, one row per line in column ``value``."""
    return spark.read.text(path)
