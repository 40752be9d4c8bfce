"""Joins on arrays of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_many(lists: DataFrame, key: str, ids: str, records: DataFrame, record_id: str,
                found: str = "found", unknown: str = "unknown") -> DataFrame:
    """Replace each array of ids by the records that they name, in the array's order.

    ``lists`` has one row per ``key``; ``records`` one row per ``record_id``.
    Returns ``key``, ``found`` (array of the records as structs) and ``unknown``
    (ids without a record).  A repeated id counts once, at its first place; NULL
    ids are ignored.  A NULL or empty array gives two empty ones.
    """
    each = lists.select(key, F.posexplode_outer(F.array_distinct(ids)).alias("place", "wanted id"))
    held = records.select(F.col(record_id).alias("wanted id"), F.struct(*records.columns).alias("record"))
    rows = each.join(held, "wanted id", "left").groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("place", "wanted id", "record"))).alias("order"))
    known = F.filter("order", lambda x: x["record"].isNotNull())
    missing = F.filter("order", lambda x: x["wanted id"].isNotNull() & x["record"].isNull())
    return rows.select(key, known["record"].alias(found), missing["wanted id"].alias(unknown))
