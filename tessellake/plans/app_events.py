"""App events, received as one JSON text each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.sources.tables import read_table

PAYLOAD = """event struct<type:string>, device struct<os:string, screen:struct<width:int>>,
    items array<struct<sku:string, price:double>>, labels map<string,string>"""


def is_json(text: str) -> Column:
    """Whether all of the text is one JSON value; keys may repeat.

    Such a text makes an array of one, and of two with another value behind it.
    Text after the value breaks the arrays or changes their lengths.
    """
    return (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)) & \
        (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).eqNullSafe(2))


def events_json_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Typed columns of every event; a payload that is missing, cut short or followed by other text is not ``valid`` and gives NULLs.

    Labels are read as a map, which keeps the order in which they were written.
    """
    events = read_table(spark, root, "event_payloads", ["event_id", "payload"]).select(
        "event_id", is_json("payload").alias("valid"), F.when(is_json("payload"), F.from_json("payload", PAYLOAD)).alias("p"))
    first = F.get("p.items", F.lit(0))
    return events.select(
        "event_id", "valid", F.col("p.event.type").alias("event_type"), F.col("p.device.os").alias("os"),
        F.col("p.device.screen.width").alias("screen_width"), first["sku"].alias("first_sku"), first["price"].alias("first_price"),
        F.when(F.col("p.items").isNotNull(), F.size("p.items")).alias("item_count"),
        F.get(F.map_values("p.labels"), F.lit(0)).alias("first_label"))
