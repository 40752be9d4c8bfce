"""Listing pages, app events, product updates, order loads, and the models on top of them."""

import numpy as np
import pandas as pd
import pytest

from reference_sql import assert_same_rows, duck
from tessellake.functions.html_tree import parse_page
from tessellake.plans import app_events, app_events_sql, catalog, catalog_sql, crop, listings, order_loads, order_loads_sql
from tessellake.sources.lake import Lake

# a page made up for this test
PAGE = """<!-- <div class="quote"><b class="text">hidden</b></div> -->
<div class="big quote"><span class="text">a &lt; <b>b</b>
 c</span><span>by <small class="author">Zo&eacute;</small> <a href="/z">about</a></span><a class="tag">x</a><a class=tag>x</a></div>
<div class="quote"><small class="author">Ann</small><br><a href="/no">no</a></div><div class="quotes"></div>
<table class="data"><thead><tr><th>N</th><th>T</th></tr></thead><tbody><tr><td>1</td><td></td><td>3</td></tr><tr></tr><tr><td> 4 </td></tr></tbody></table>
<table><tbody><tr><td>no</td></tr></tbody></table><table class="data"><tbody><tr><td>5</td></tr></tbody></table>"""


def test_quotes_and_cells_of_a_page():
    page = parse_page(PAGE)
    assert list(listings.quotes_of(page)) == [(1, "a < b c", "Zoé", ["x", "x"], "/z"), (2, None, "Ann", [], None)]
    assert list(listings.cells_of(page)) == [(1, 1, 1, "N", "1"), (1, 1, 2, "T", ""), (1, 1, 3, None, "3"), (1, 3, 1, "N", "4"),
                                             (2, 1, 1, None, "5")]
    assert not list(listings.quotes_of(parse_page(None)))


def test_pages_give_quotes_and_cells(spark, sf0001):
    quotes = listings.page_quotes(spark, sf0001)
    assert quotes.count() == quotes.select("page_id", "quote_no").distinct().count() > 0
    assert Lake(spark).current("reports/quote_authors").count() == 5
    assert {r.column_name for r in listings.page_tables(spark, sf0001).collect()} >= {"Nom", "Age", "Ville"}


@pytest.mark.parametrize("job, sql", [
    (app_events.events_json_flatten, app_events_sql.EVENTS_JSON_FLATTEN),
    (catalog.product_document_updates, catalog_sql.PRODUCT_DOCUMENT_UPDATES),
    (order_loads.orders_with_tax, order_loads_sql.ORDERS_WITH_TAX),
    (order_loads.orders_load_metrics, order_loads_sql.ORDERS_LOAD_METRICS)], ids=lambda x: getattr(x, "__name__", ""))
def test_equals_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_errors_by_crop_cancel_out(spark, sf001):
    rows = crop.yield_errors_by_crop(spark, sf001).collect()
    assert sum(r.rows * r.mean_residual for r in rows) == pytest.approx(0, abs=1e-3 * sum(r.rows for r in rows))
    worst = Lake(spark).current("reports/worst_yield_errors").selectExpr("max(abs(residual))").first()[0]
    assert worst == pytest.approx(max(r.max_abs_residual for r in rows))


def test_classifiers_share_their_test_rows(spark, sf001):
    rows = crop.yield_classifier_comparison(spark, sf001).collect()
    assert {(r.rows, r.tp + r.fn) for r in rows} == {(rows[0].tp + rows[0].fp + rows[0].fn + rows[0].tn, rows[0].tp + rows[0].fn)}
    assert all(r.accuracy == pytest.approx(r.recall) and r.accuracy >= 0.75 for r in rows)
    assert [r.model for r in rows if r.best] == [max(rows, key=lambda r: r.f1).model]


def test_weighted_scores_without_positive_predictions():
    assert crop.weighted_scores(0, 0, 5, 15) == pytest.approx((0.75, 0.5625, 0.75, 0.75 * 2 * 0.75 / 1.75))
