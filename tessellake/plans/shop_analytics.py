"""Web-shop analytics on the lake tables: validation, mutations, reports and tests.

Inputs are the raw feeds or the silver tables of :mod:`tessellake.plans.lake`.
Statistical tests reduce the data to a few per-group sums in Spark and finish
the formula on those rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.functions import distributions as dist
from tessellake.functions.parsing import instant, is_ipv4, parse_timestamp, percent, whole_days_between
from tessellake.operators.records import dense_keys
from tessellake.operators.sequences import previous_in_sequence
from tessellake.operators.stats import midranks
from tessellake.plans.lake import (ORDER_TS, build_silver_visits, customer_upsert_df, revenue_by_channel_df,
                                   silver_customers_df, silver_orders_df)
from tessellake.sources.lake import Lake, replace_catalog_table
from tessellake.sources.tables import read_table

Z95 = 1.959964


# ---------------------------------------------------------------- validation

QUARANTINE_RULES = ["missing_customer", "unknown_customer", "bad_timestamp", "bad_quantity", "bad_price"]


def _known(df: DataFrame, keys: DataFrame, col: str, flag: str) -> DataFrame:
    """Left join a distinct key set as a boolean flag (no row multiplication)."""
    ids = keys.filter(F.col(col).isNotNull()).select(col).distinct().withColumn(flag, F.lit(True))
    return df.join(ids, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orders_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Label every raw order row with the first rule it breaks; write valid and rejected rows apart."""
    orders = read_table(spark, root, "shop_orders")
    flagged = _known(orders, read_table(spark, root, "shop_customers", ["customer_id"]), "customer_id", "_known")
    ts = parse_timestamp("order_ts", ORDER_TS)
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
              .when(~F.col("_known"), F.lit("unknown_customer"))
              .when(ts.isNull(), F.lit("bad_timestamp"))
              .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
              .when(F.col("unit_price").isNull() | (F.col("unit_price") < 0), F.lit("bad_price"))
              .otherwise(F.lit("valid")))
    lake = Lake(spark)
    labelled = lake.publish_and_read(flagged.withColumn("reason", reason).drop("_known"), "quarantine/labelled")
    stamp_valid = lake.publish(labelled.filter(F.col("reason") == "valid").drop("reason"), "quarantine/valid")
    stamp_rej = lake.publish(labelled.filter(F.col("reason") != "valid"), "quarantine/rejected")
    written = spark.read.parquet(stamp_valid).withColumn("reason", F.lit("valid")) \
        .unionByName(spark.read.parquet(stamp_rej))
    return written.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"), F.min("order_id").alias("example_order_id"))


CONSTRAINTS = ["pk_order_id", "not_null_customer_id", "check_quantity_positive", "check_price_not_negative",
               "not_null_total_amount", "enum_channel", "fk_customer", "fk_product"]


def order_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key, not-null, check, enum and foreign-key violations in the raw order feed."""
    orders = read_table(spark, root, "shop_orders")
    per_id = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    pk = per_id.filter(F.col("n") > 1).agg(
        F.lit("pk_order_id").alias("constraint_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"),
        F.min("order_id").alias("example_order_id"))
    f = _known(orders, read_table(spark, root, "shop_customers", ["customer_id"]), "customer_id", "_cust")
    prods = read_table(spark, root, "catalog_products", ["id"]).withColumnRenamed("id", "product_id")
    f = _known(f, prods, "product_id", "_prod")
    checks = {
        "not_null_customer_id": F.col("customer_id").isNull(),
        "check_quantity_positive": F.coalesce(F.col("quantity") <= 0, F.lit(False)),
        "check_price_not_negative": F.coalesce(F.col("unit_price") < 0, F.lit(False)),
        "not_null_total_amount": F.col("total_amount").isNull(),
        "enum_channel": ~F.coalesce(F.col("channel").isin("web", "mobile", "store"), F.lit(False)),
        "fk_customer": F.col("customer_id").isNotNull() & ~F.col("_cust"),
        "fk_product": ~F.col("_prod"),
    }
    aggs = []
    for name, cond in checks.items():
        aggs += [F.count_if(cond).alias(f"{name}__n"), F.min(F.when(cond, F.col("order_id"))).alias(f"{name}__x")]
    wide = f.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.col(f"{n}__n").cast("bigint").alias("violations"),
                 F.col(f"{n}__x").alias("example_order_id")) for n in checks])).alias("c")).select("c.*")
    return pk.unionByName(stacked)


EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
PHONE = r"^\+?[0-9 ]{8,20}\z"


def contact_format_validation(spark: SparkSession, root: str) -> DataFrame:
    """Checked, valid and invalid counts for email, phone and visit address rules."""
    cust = read_table(spark, root, "shop_customers", ["email", "phone"])
    visits = read_table(spark, root, "site_visits", ["ip"])

    def rule(df: DataFrame, name: str, col: str, valid: Column) -> DataFrame:
        checked = df.filter(F.col(col).isNotNull() & (F.trim(F.col(col)) != ""))
        return checked.agg(F.lit(name).alias("rule"), F.count(F.lit(1)).alias("checked"),
                           F.count_if(valid).alias("valid")) \
            .withColumn("invalid", F.col("checked") - F.col("valid"))

    return rule(cust, "email", "email", F.col("email").rlike(EMAIL)) \
        .unionByName(rule(cust, "phone", "phone", F.col("phone").rlike(PHONE))) \
        .unionByName(rule(visits, "ipv4", "ip", is_ipv4("ip")))


MISSING_TOKENS = ["null", "none", "nan", "n/a"]


def customer_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw customer feed: type, missing values (with sentinels), completeness, distinct values."""
    raw = read_table(spark, root, "shop_customers")
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}

    def missing(c: str) -> Column:
        col = F.col(c)
        if types[c] == "string":
            return col.isNull() | (F.trim(col) == "") | F.lower(col).isin(MISSING_TOKENS)
        return col.isNull()

    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), missing(c).alias("missing"), F.col(c).cast("string").alias("value"))
        for c in raw.columns])).alias("x")).select("x.*")
    per_value = cells.groupBy("column_name", "missing", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
        F.count_if(~F.col("missing")).alias("distinct_values"))
    type_df = spark.createDataFrame(list(types.items()), "column_name string, data_type string")
    return prof.join(F.broadcast(type_df), "column_name").select(
        "column_name", "data_type", F.col("rows").cast("bigint"), F.col("missing").cast("bigint"),
        percent(F.col("rows") - F.col("missing"), F.col("rows")).alias("completeness_pct"),
        F.col("distinct_values").cast("bigint"))


def clean_sales_orders(spark: SparkSession, root: str) -> DataFrame:
    """Classroom cleaning of raw orders, in fixed order, ending with price imputation by product mean."""
    raw = read_table(spark, root, "shop_orders")
    step = raw.withColumn("quantity", F.abs("quantity")).filter(F.col("quantity") != 0) \
        .withColumn("customer_id", F.coalesce("customer_id", F.lit(-1).cast("bigint"))) \
        .withColumn("order_ts", parse_timestamp("order_ts", ORDER_TS)).filter(F.col("order_ts").isNotNull())
    means = step.groupBy("product_id").agg(F.avg("unit_price").alias("_mean"))
    # one row per product: joined back instead of a window, so a best-selling
    # product does not gather all its rows in one task
    imputed = step.join(means, "product_id", "left") \
        .withColumn("unit_price", F.coalesce("unit_price", "_mean"))
    return imputed.select("order_id", "customer_id", "product_id", "quantity", "unit_price", "order_ts", "channel")


# ---------------------------------------------------------------- customer behaviour

def churn_features_df(spark: SparkSession, root: str) -> DataFrame:
    orders = silver_orders_df(spark, root, ["customer_id", "order_id", "product_id", "total_amount", "order_ts"])
    latest = orders.agg(F.max("order_ts")).first()[0]
    per = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("product_id").alias("products"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("spend"), F.max("order_ts").alias("last_order_ts"))
    # the snapshot time is one scalar, passed to every customer as a literal
    with_t = per.withColumn("_t", instant(latest))
    days = whole_days_between(F.col("last_order_ts"), F.col("_t"))
    return with_t.select("customer_id", "orders", "products", "spend", "last_order_ts", days.alias("days_idle"),
                         (days > 90).alias("churned"))


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: distinct orders and products, spend, last order and a 90-day churn flag."""
    return churn_features_df(spark, root)


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's orders with the previous order, the gap in whole days and the amount change."""
    orders = silver_orders_df(spark, root, ["customer_id", "order_id", "order_ts", "total_amount"])
    seq = previous_in_sequence(orders, "customer_id", ["order_ts", "order_id"],
                               ["order_id", "order_ts", "total_amount"], F.date_trunc("month", "order_ts"))
    change = F.col("total_amount") - F.col("prev_total_amount")
    return seq.select(
        "customer_id", "order_id", "order_ts", "total_amount", "prev_order_id", "prev_order_ts",
        whole_days_between(F.col("prev_order_ts"), F.col("order_ts")).alias("gap_days"),
        change.alias("amount_change"),
        F.when(F.col("prev_total_amount") != 0, change / F.col("prev_total_amount") * 100).alias("pct_change"))


BANDS = [("0-20", 0.0, 20.0), ("20-50", 20.0, 50.0), ("50-100", 50.0, 100.0), ("100-250", 100.0, 250.0),
         ("250+", 250.0, None)]


def order_value_bands(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per left-closed order-value band; missing or negative totals go to 'other'."""
    t = F.col("total_amount")
    band = F.lit("other")
    for name, lo, hi in reversed(BANDS):
        cond = (t >= lo) if hi is None else ((t >= lo) & (t < hi))
        band = F.when(cond, F.lit(name)).otherwise(band)
    orders = silver_orders_df(spark, root, ["total_amount"]).withColumn("band", band)
    return orders.groupBy("band").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("band") != "other", t)), F.lit(0.0)).alias("revenue"))


def channel_payment_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Orders per channel and payment method, empty combinations included, with row shares.

    The grid of observed channels and methods comes from a pivot (the method
    list is bounded by the categories present), then is unpivoted back.
    """
    orders = silver_orders_df(spark, root, ["channel", "payment_method"]) \
        .withColumn("payment_method", F.coalesce("payment_method", F.lit("unknown")))
    methods = [r[0] for r in orders.select("payment_method").distinct().collect()]
    wide = orders.groupBy("channel").pivot("payment_method", methods).agg(F.count(F.lit(1)))
    long = wide.select("channel", F.explode(F.array(*[
        F.struct(F.lit(m).alias("payment_method"), F.coalesce(F.col(f"`{m}`"), F.lit(0)).cast("bigint").alias("orders"))
        for m in methods])).alias("x")).select("channel", "x.*")
    total = long.groupBy("channel").agg(F.sum("orders").alias("_tot"))
    return long.join(total, "channel").select("channel", "payment_method", "orders",
                                              (F.col("orders") / F.col("_tot")).alias("row_share"))


def visitors_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Customers seen on the site who never placed a clean order, with visit count and last visit."""
    visits = build_silver_visits(read_table(spark, root, "site_visits")).filter(F.col("customer_id").isNotNull())
    buyers = silver_orders_df(spark, root, ["customer_id"])
    return visits.join(buyers, "customer_id", "left_anti").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"), F.max("ts").alias("last_visit"))


def customer_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How far customers and orders match: both found, customers who never ordered, orders of unknown customers.

    Orders are added up per customer before the join, so a customer with many
    orders is one row in it.
    """
    per_customer = silver_orders_df(spark, root, ["customer_id", "order_id", "total_amount"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    known = silver_customers_df(spark, root).select("customer_id", F.lit(True).alias("known"))
    found = F.when(F.col("known").isNull(), "unknown customer").when(F.col("orders").isNull(), "no orders").otherwise("matched")
    return known.join(per_customer, "customer_id", "full").groupBy(found.alias("found")).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def customer_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys 1..n for clean customers in customer id order, written as a dimension table."""
    keyed = dense_keys(silver_customers_df(spark, root).select("customer_id"), "customer_id", "customer_sk")
    return Lake(spark).publish_and_read(keyed.select("customer_id", "customer_sk"), "dims/customer_keys")


# ---------------------------------------------------------------- table mutations

def orders_delete_small(spark: SparkSession, root: str, threshold: float = 1.0) -> DataFrame:
    """Delete clean orders with a total below ``threshold``; unknown totals stay.  The rest becomes the
    current silver orders, and the deleted rows are returned.
    """
    orders = Lake(spark).publish_and_read(silver_orders_df(spark, root), "silver/orders")
    doomed = F.coalesce(F.col("total_amount") < threshold, F.lit(False))
    Lake(spark).publish(orders.filter(~doomed), "silver/orders")
    return orders.filter(doomed)


def orders_free_shipping_update(spark: SparkSession, root: str, min_total: float = 100.0) -> DataFrame:
    """Waive shipping on orders of at least ``min_total``, crediting it to the discount; returns changes."""
    orders = Lake(spark).publish_and_read(silver_orders_df(spark, root), "silver/orders")
    hit = F.coalesce((F.col("total_amount") >= min_total) & (F.col("shipping_cost") > 0), F.lit(False))
    new_discount = F.coalesce(F.col("discount_applied"), F.lit(0.0)) + F.col("shipping_cost")
    # every right side reads the old row: all assignments are in one projection
    updated = orders.withColumns({
        "shipping_cost": F.when(hit, F.lit(0.0)).otherwise(F.col("shipping_cost")),
        "discount_applied": F.when(hit, new_discount).otherwise(F.col("discount_applied")),
    })
    Lake(spark).publish(updated, "silver/orders")
    return orders.filter(hit).select("order_id", F.col("shipping_cost").alias("old_shipping_cost"),
                                     F.col("discount_applied").alias("old_discount"), new_discount.alias("new_discount"))


class MaterializedView:
    """A stored query result that changes only on an explicit full refresh."""

    def __init__(self, spark: SparkSession, name: str):
        self.lake, self.name = Lake(spark), f"views/{name}"

    def refresh(self, df: DataFrame) -> None:
        self.lake.publish(df, self.name)

    def read(self) -> DataFrame:
        return self.lake.current(self.name)


def channel_revenue_materialized_view(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored revenue-by-channel snapshot over all orders, then read it."""
    view = MaterializedView(spark, "channel_revenue")
    view.refresh(revenue_by_channel_df(silver_orders_df(spark, root)))
    return view.read()


# ---------------------------------------------------------------- marketing

def campaign_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Click-through, conversion, cost per click and per acquisition, and budget ROI per campaign."""
    c = read_table(spark, root, "campaigns")
    z = {k: F.coalesce(F.col(k), F.lit(0)) for k in ["impressions", "clicks", "conversions"]}
    budget, spend = F.coalesce("budget", F.lit(0.0)), F.coalesce("spend", F.lit(0.0))

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)

    kpis = c.select(
        "campaign_id", "campaign_name", "campaign_type", "status",
        z["impressions"].cast("bigint").alias("total_impressions"), z["clicks"].cast("bigint").alias("total_clicks"),
        z["conversions"].cast("bigint").alias("total_conversions"),
        (ratio(z["clicks"], z["impressions"]) * 100).alias("ctr"),
        (ratio(z["conversions"], z["clicks"]) * 100).alias("conversion_rate"),
        ratio(spend, z["clicks"]).alias("cpc"), ratio(spend, z["conversions"]).alias("cpa"),
        (ratio(budget - spend, budget) * 100).alias("roi"))
    return replace_catalog_table(spark, kpis, "campaign_performance")


def campaign_type_ab_test(spark: SparkSession, root: str) -> DataFrame:
    """Two-proportion test of conversions per click: Email campaigns (A) against Social (B)."""
    c = read_table(spark, root, "campaigns").filter(
        F.col("campaign_type").isin("Email", "Social") & F.col("clicks").isNotNull() & F.col("conversions").isNotNull())
    g = {r["campaign_type"]: (r["n"], r["x"]) for r in c.groupBy("campaign_type").agg(
        F.sum("clicks").alias("n"), F.sum("conversions").alias("x")).collect()}
    na, xa = g.get("Email", (0, 0))
    nb, xb = g.get("Social", (0, 0))
    ra = xa / na if na else None
    rb = xb / nb if nb else None
    lift = z = p = lo = hi = h = None
    if ra is not None and rb is not None:
        lift = (rb - ra) / ra if ra else None
        pooled = (xa + xb) / (na + nb)
        se0 = math.sqrt(pooled * (1 - pooled) * (1 / na + 1 / nb))
        z = (rb - ra) / se0 if se0 else None
        p = dist.normal_two_sided(z) if z is not None else None
        se1 = math.sqrt(ra * (1 - ra) / na + rb * (1 - rb) / nb)
        lo, hi = rb - ra - Z95 * se1, rb - ra + Z95 * se1
        h = 2 * math.asin(math.sqrt(rb)) - 2 * math.asin(math.sqrt(ra))
    return spark.createDataFrame([(int(na), int(xa), ra, int(nb), int(xb), rb, lift, z, p, lo, hi, h)],
                                 "n_a bigint, x_a bigint, rate_a double, n_b bigint, x_b bigint, rate_b double, "
                                 "lift double, z double, p_value double, diff_low double, diff_high double, "
                                 "cohens_h double")


def consent_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Marketing consent rate per country with Wald and Wilson 95 % intervals."""
    people = customer_upsert_df(spark, root).filter(F.col("country").isNotNull() & F.col("marketing_consent").isNotNull())
    g = people.groupBy("country").agg(F.count(F.lit(1)).alias("n"), F.count_if("marketing_consent").alias("consenting"))
    n, p, z = F.col("n").cast("double"), F.col("p"), F.lit(Z95)
    g = g.withColumn("p", F.col("consenting") / F.col("n"))
    half = z * F.sqrt(p * (1 - p) / n)
    centre = p + z * z / (2 * n)
    spread = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    den = 1 + z * z / n
    return g.select("country", "n", "consenting", "p", (p - half).alias("wald_low"), (p + half).alias("wald_high"),
                    ((centre - spread) / den).alias("wilson_low"), ((centre + spread) / den).alias("wilson_high"))


def order_amount_welch_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch's t test of mean order amount, web (a) against store (b), with intervals and Cohen's d.

    A channel with fewer than two orders has no interval, and then there is no test: those figures are NULL.
    """
    o = silver_orders_df(spark, root, ["channel", "total_amount"]) \
        .filter(F.col("total_amount").isNotNull() & F.col("channel").isin("web", "store"))
    g = {r["channel"]: (r["n"], r["m"], r["v"]) for r in o.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.avg("total_amount").alias("m"), F.var_samp("total_amount").alias("v")).collect()}
    (na, ma, va), (nb, mb, vb) = (g.get(channel, (0, None, None)) for channel in ("web", "store"))

    def ci(n, m, v):
        if n < 2:
            return None, None
        half = dist.t_ppf(0.975, n - 1) * math.sqrt(v / n)
        return m - half, m + half

    test = (None,) * 4
    if min(na, nb) > 1 and va + vb > 0:
        se2 = va / na + vb / nb
        t = (ma - mb) / math.sqrt(se2)
        df = se2 ** 2 / ((va / na) ** 2 / (na - 1) + (vb / nb) ** 2 / (nb - 1))
        pooled = math.sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2))
        test = t, df, dist.t_two_sided(t, df), abs(ma - mb) / pooled
    return spark.createDataFrame(
        [(na, ma, *ci(na, ma, va), nb, mb, *ci(nb, mb, vb), *test)],
        "n_a bigint, mean_a double, ci_a_low double, ci_a_high double, n_b bigint, mean_b double, "
        "ci_b_low double, ci_b_high double, t double, df double, p_value double, cohens_d double")


def channel_amount_mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    """Mann-Whitney U of order amounts, web against mobile, tie-corrected normal approximation."""
    o = silver_orders_df(spark, root, ["channel", "total_amount"]) \
        .filter(F.col("total_amount").isNotNull() & F.col("channel").isin("web", "mobile"))
    per = o.groupBy("total_amount").agg(F.count(F.lit(1)).alias("t"),
                                        F.count_if(F.col("channel") == "web").alias("t_web"))
    per = Lake(spark).publish_and_read(per, "reports/channel_amount_counts")
    r = midranks(per, "total_amount").agg(
        F.sum("t_web").alias("n1"), F.sum(F.col("t") - F.col("t_web")).alias("n2"),
        F.sum(F.col("t_web") * F.col("midrank")).alias("r1"),
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("ties")).collect()[0]
    n1, n2, r1, ties = int(r["n1"] or 0), int(r["n2"] or 0), float(r["r1"] or 0.0), float(r["ties"] or 0.0)
    N = n1 + n2
    u = r1 - n1 * (n1 + 1) / 2.0
    var = n1 * n2 / 12.0 * ((N + 1) - ties / (N * (N - 1))) if N > 1 else 0.0
    z = (u - n1 * n2 / 2.0) / math.sqrt(var) if var > 0 else None
    p = dist.normal_two_sided(z) if z is not None else None
    return spark.createDataFrame([(n1, n2, u, z, p, z / math.sqrt(N) if z is not None else None)],
                                 "n_web bigint, n_mobile bigint, u_web double, z double, p_value double, effect_r double")


def order_amount_sampling_distribution(spark: SparkSession, root: str, n: int = 100, replicates: int = 1000,
                                       seed: int = 42) -> DataFrame:
    """Means of ``replicates`` seeded resamples of size ``n`` drawn with replacement from all order totals.

    The population is numbered 1..N (range buckets, no single-partition
    window); the draws are a generated table whose row index comes from a
    seeded hash, joined to the population by number.  Work grows with the
    population only through that join.
    """
    pop = silver_orders_df(spark, root, ["order_id", "total_amount"]).filter(F.col("total_amount").isNotNull())
    numbered = dense_keys(pop, "order_id", "idx")
    size = numbered.count()
    draws = spark.range(replicates * n).select(
        (F.col("id") / n).cast("int").alias("replicate"), F.col("id").alias("draw"))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("draw")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    draws = draws.withColumn("idx", (F.floor(u * size) + 1).cast("bigint"))
    sampled = draws.join(numbered.select("idx", "total_amount"), "idx")
    return sampled.groupBy((F.col("replicate") + 1).cast("int").alias("replicate")) \
        .agg(F.avg("total_amount").alias("sample_mean"))


ORDER_DOC = "array<struct<order_id:bigint,order_ts:timestamp_ntz,product_id:int,quantity:int,total_amount:double>>"


MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def customer_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each clean customer with its orders nested as an array, exported as JSON Lines.

    Orders are grouped per customer before the join, so the join sees one row
    per customer on each side; a customer's array holds all of its orders.
    """
    orders = silver_orders_df(spark, root)
    nested = orders.groupBy("customer_id").agg(F.array_sort(F.collect_list(
        F.struct("order_ts", "order_id", "product_id", "quantity", "total_amount"))).alias("_o"))
    nested = nested.select("customer_id", F.transform("_o", lambda o: F.struct(
        o["order_id"].alias("order_id"), o["order_ts"].alias("order_ts"), o["product_id"].alias("product_id"),
        o["quantity"].alias("quantity"), o["total_amount"].alias("total_amount"))).alias("orders"))
    docs = silver_customers_df(spark, root).select("customer_id", "country").join(nested, "customer_id", "left") \
        .select("customer_id", "country", F.coalesce("orders", F.array().cast(ORDER_DOC)).alias("orders"))
    path = Lake(spark).publish(docs, "exports/customer_order_documents", fmt="json", timestampNTZFormat=MICROSECONDS)
    return spark.read.option("timestampNTZFormat", MICROSECONDS).schema(f"customer_id bigint, country string, orders {ORDER_DOC}").json(path)
