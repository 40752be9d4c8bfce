"""Reports over tables in which a whole group is missing."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tessellake.plans import crop, shop_analytics


def test_welch_without_store_orders(spark, sf0001, tmp_path):
    orders = pq.read_table(f"{sf0001}/shop_orders.parquet")
    pq.write_table(orders.filter(pc.not_equal(pc.utf8_lower(pc.utf8_trim_whitespace(orders["channel"])), "store")),
                   tmp_path / "shop_orders.parquet")
    row = shop_analytics.order_amount_welch_test(spark, str(tmp_path)).first()
    full = shop_analytics.order_amount_welch_test(spark, sf0001).first()
    assert (row.n_a, row.mean_a, row.ci_a_low) == pytest.approx((full.n_a, full.mean_a, full.ci_a_low))
    assert row.n_b == 0 and row.t is None and full.p_value is not None


@pytest.mark.parametrize("keep, missing", [(pc.greater, "negatives"), (pc.less_equal, "positives")])
def test_curves_with_one_class(spark, sf0001, tmp_path, keep, missing):
    crops = pq.read_table(f"{sf0001}/crop_yield.parquet")
    pq.write_table(crops.filter(keep(crops["hg_ha_yield"], crop.HIGH_YIELD_CUT)), tmp_path / "crop_yield.parquet")
    row = crop.rule_score_roc_pr(spark, str(tmp_path)).first()
    assert row[missing] == 0 and row.auc is None and row.positives + row.negatives > 0
    assert (row.best_f1 is None) == (missing == "positives")
