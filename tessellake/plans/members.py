"""Club members, received as JSON documents whose fields vary in type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellake.functions.variants import text_array, whole_number


def typed_members(documents: DataFrame, key: str = "athlete_id", document: str = "document") -> DataFrame:
    """Age and sports of every member in columns of one type, and whether coaches play all they coach.

    ``Sports.Jouer`` and ``Sports.Entrainer`` may hold an array, a single text or
    nothing; ``Age`` a number, a wrapped number or a text.  A document that is
    not JSON gives NULLs.
    """
    typed = documents.withColumn("parsed", F.try_parse_json(document)).select(
        key, whole_number(F.col("parsed"), "$.Age").alias("age"), text_array(F.col("parsed"), "$.Sports.Jouer").alias("plays"),
        text_array(F.col("parsed"), "$.Sports.Entrainer").alias("coaches"))
    return typed.withColumn("coaches_own_sports", F.size(F.array_except("coaches", "plays")) == 0)
