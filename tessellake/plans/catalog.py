"""Scraped product catalogue: price parsing, current products, tags, comments and prices over time.

``current_products`` folds all snapshots into one current record per product;
the reports on tags, comments and value start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellake.functions.parsing import instant, parse_price, price_currency
from tessellake.operators.arrays import lookup_many
from tessellake.operators.records import top_k
from tessellake.operators.sequences import previous_in_sequence
from tessellake.plans.lake import newest_first
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_products")


def catalog_price_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot's price text as a number and a currency."""
    return snapshots(spark, root).select("id", "scraped_at", "price_text", parse_price("price_text").alias("price"),
                                         price_currency("price_text").alias("currency"))


def sku(name: F.Column) -> F.Column:
    """Stable product key: upper-case first 12 hex digits of the MD5 of the name."""
    return F.upper(F.substring(F.md5(name), 1, 12))


CURRENT_FIELDS = ["url", "name", "category", "price", "available", "rating", "tags", "comments"]


def build_current_products(snaps: DataFrame, fields: list[str] = CURRENT_FIELDS) -> DataFrame:
    """One current record per product: the last snapshot applied, with audit times.

    Snapshots apply in ``scraped_at`` order; ties take the smallest price text
    (NULL last), then the smallest url.  One combinable aggregate per product,
    which carries only the wanted ``fields``.
    """
    typed = snaps.withColumn("price", parse_price("price_text"))
    order = F.struct(newest_first("scraped_at"), F.col("price_text").isNull(), F.col("price_text"),
                     F.col("url").isNull(), F.col("url"))
    per = typed.groupBy("id").agg(
        F.min_by(F.struct(*fields), order).alias("_r"),
        F.min("scraped_at").alias("created_at"), F.max("scraped_at").alias("updated_at"),
        F.count(F.lit(1)).alias("snapshots"))
    return per.select("id", *([sku(F.col("_r.name")).alias("sku")] if "name" in fields else []),
                      *[F.col(f"_r.{c}").alias(c) for c in fields], "created_at", "updated_at", "snapshots")


def current_products(spark: SparkSession, root: str, fields: list[str] = CURRENT_FIELDS) -> DataFrame:
    return build_current_products(snapshots(spark, root), fields)


def wished_products(spark: SparkSession, root: str, lists: DataFrame) -> DataFrame:
    """The current products of every customer's wish list (``customer_id``, ``product_ids``), in the list's order, and unknown ids."""
    products = current_products(spark, root, ["name", "price", "available"]).select("id", "name", "price", "available")
    return lookup_many(lists, "customer_id", "product_ids", products, "id", "products", "unknown_ids")


def product_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the current product table to a new version and return it once committed.

    The fold is a pure function of the snapshots, so applying the same
    snapshots again yields the same table.
    """
    lake = Lake(spark)
    lake.publish(current_products(spark, root), "current/products")
    return lake.current("current/products")


def price_history_30d(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Price points of the trailing ``days`` days before the latest scrape."""
    snaps = snapshots(spark, root)
    as_of = snaps.agg(F.max("scraped_at")).first()[0]
    lo = F.timestamp_add("DAY", F.lit(-days), instant(as_of))
    recent = snaps.filter((F.col("scraped_at") > lo) & (F.col("scraped_at") <= instant(as_of))
                          & F.col("price_text").isNotNull())
    return recent.select("id", "scraped_at", parse_price("price_text").alias("price"))


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive snapshots of a product whose parsed price differs from the previous one."""
    snaps = snapshots(spark, root).filter(F.col("price_text").isNotNull()) \
        .select("id", "scraped_at", "price_text", "url", parse_price("price_text").alias("price"))
    seq = previous_in_sequence(snaps, "id", ["scraped_at", "price_text", "url"], ["price"],
                               F.year("scraped_at") * 12 + F.month("scraped_at"))
    changed = seq.filter(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
    change = F.col("price") - F.col("prev_price")
    return changed.select("id", "scraped_at", F.col("prev_price").alias("previous_price"), "price",
                          change.alias("change"),
                          F.when(F.col("prev_price") != 0, change / F.col("prev_price") * 100).alias("pct_change"))


def value_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` current products by rating per hundred currency units of price."""
    cur = current_products(spark, root, ["name", "price", "rating"]).filter((F.col("price") > 0) & (F.col("rating") > 0)) \
        .withColumn("value_score", F.col("rating") / (F.col("price") / 100))
    return top_k(cur, [F.desc("value_score"), F.asc("id")], k).select("rank", "id", "name", "price", "rating",
                                                                       "value_score")


def _product_tags(spark: SparkSession, root: str) -> DataFrame:
    cur = current_products(spark, root, ["category", "tags"])
    return cur.select("id", F.coalesce("category", F.lit("Unknown")).alias("category"),
                      F.filter(F.array_distinct(F.coalesce("tags", F.array().cast("array<string>"))),
                               lambda t: t.isNotNull()).alias("tagset"))


def tag_profile(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per category, tags by number of products carrying them; the top ``k`` ranked."""
    per = _product_tags(spark, root).select("category", F.explode("tagset").alias("tag")) \
        .groupBy("category", "tag").agg(F.count(F.lit(1)).alias("products"))
    w = Window.partitionBy("category").orderBy(F.desc("products"), F.asc("tag"))
    # rank-then-filter is planned with a per-partition group limit before the shuffle
    return per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Products carrying each unordered pair of different tags (a product holds at most a few tags)."""
    tags = _product_tags(spark, root).select("id", F.array_sort(F.col("tagset")).alias("t"))
    pairs = tags.select(F.explode(F.flatten(F.transform(
        "t", lambda x, i: F.transform(F.slice("t", i + 2, F.greatest(F.size("t"), F.lit(1))),
                                      lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")))))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")) \
        .agg(F.count(F.lit(1)).alias("products"))


def comments_unwind(spark: SparkSession, root: str) -> DataFrame:
    """One row per comment of each current product, with its 1-based position."""
    cur = current_products(spark, root, ["comments"])
    return cur.select("id", F.posexplode("comments").alias("pos", "c")).select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), F.col("c.user").alias("user"),
        F.col("c.comment").alias("comment"))


def product_array_filters(spark: SparkSession, root: str) -> DataFrame:
    """Tag membership, sizes, first comment and some/none/every comment tests per current product."""
    cur = current_products(spark, root, ["tags", "comments"])
    tags = F.coalesce("tags", F.array().cast("array<string>"))
    comments = F.coalesce("comments", F.array().cast(cur.schema["comments"].dataType))

    def has(tag: str) -> F.Column:
        return F.coalesce(F.array_contains(tags, tag), F.lit(False))

    def disappointed(c):
        return F.coalesce(F.lower(c["comment"]).contains("déçu"), F.lit(False))

    return cur.select(
        "id", F.size(F.array_distinct(tags)).cast("int").alias("distinct_tags"),
        has("promo").alias("has_promo"), (has("promo") & has("eco")).alias("promo_and_eco"),
        F.size(comments).cast("int").alias("comment_count"),
        F.get(comments, 0)["comment"].alias("first_comment"),
        F.exists(comments, disappointed).alias("any_disappointed"),
        (~F.exists(comments, disappointed)).alias("no_disappointed"),
        F.forall(comments, disappointed).alias("all_disappointed"))


def category_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact price quartiles per category of current products (linear interpolation)."""
    cur = current_products(spark, root, ["category", "price"]).filter(F.col("price") > 0) \
        .withColumn("category", F.coalesce("category", F.lit("Unknown")))
    return cur.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.percentile("price", 0.25).alias("q1"),
        F.percentile("price", 0.5).alias("median"), F.percentile("price", 0.75).alias("q3"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def product_document_updates(spark: SparkSession, root: str) -> DataFrame:
    """Tags and comments of every current product after this catalogue's standing updates.

    Products rated 4 or more gain the tag ``recommande`` and comments that only
    say ``bof`` are removed.  The whole documents, without ``url``, go to
    ``current/product_documents``.
    """
    good = F.coalesce(F.col("rating") >= 4, F.lit(False))
    tags = F.when(good, F.concat(F.coalesce("tags", F.array().cast("array<string>")), F.array(F.lit("recommande")))) \
        .otherwise(F.col("tags"))
    kept = F.filter("comments", lambda c: ~c["comment"].eqNullSafe("bof"))
    removed = F.coalesce(F.size(kept) < F.size("comments"), F.lit(False))
    updated = current_products(spark, root).drop("url").withColumns({"tags": tags, "comments": kept, "changed": good | removed})
    lake = Lake(spark)
    lake.publish(updated.drop("changed"), "current/product_documents")
    return updated.select("id", "tags", "comments", "changed")
