from decimal import ROUND_FLOOR, ROUND_HALF_EVEN, Decimal

import pytest

from reference_sql import assert_same_rows, duck
from tessellake.plans import sales, sales_sql
from tessellake.sources.lake import Lake


@pytest.mark.parametrize("job, sql", [
    (sales.lineitem_price_bands, sales_sql.LINEITEM_PRICE_BANDS), (sales.sales_profitability, sales_sql.SALES_PROFITABILITY),
    (sales.sales_average_discounts, sales_sql.SALES_AVERAGE_DISCOUNTS), (sales.login_log_parse, sales_sql.LOGIN_LOG_PARSE)], ids=lambda x: getattr(x, "__name__", ""))
def test_equals_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_band_counts_are_reported(spark, sf0001):
    lines = sales.lineitem_price_bands(spark, sf0001).count()
    assert lines == Lake(spark).current("reports/price_band_counts").groupBy().sum("lines").first()[0]


def test_loyalty_amounts_in_decimals(spark, sf0001):
    raw = {}
    for s, c, k, q, p in duck(sf0001).execute("SELECT sale_id, customer_status, category, quantity, unit_price FROM store_sales").fetchall():
        cut = {"Premium": "0.95", "VIP": "0.9"}.get(c, "1")
        total = None if q is None or p is None else (q * Decimal(str(p)) * Decimal(cut)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        points = {"Standard": 1, "Premium": 2, "VIP": 3}.get(c, 0) + {"Électronique": 2, "Sport": 1}.get(k, 0)
        raw[s] = (None, None) if total is None else (float(total), points + int((total / 100).to_integral_value(ROUND_FLOOR)))
    found = sales.sales_loyalty_scores(spark, sf0001).collect()
    assert found and all((r.total, r.score) == raw[r.sale_id] for r in found)
