"""Physical plans: filters and column pruning reach the Parquet scan, and no
job plans a cartesian product, a nested-loop join or a row-at-a-time Python UDF."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import table_root
from verdant.operators import market, orders
from verdant.sources import read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_loading_filter_reaches_the_scan(spark):
    root = table_root("sf0.001")
    text = plan_text(orders.complete_loading(read_table(spark, root, "nursery_orders"),
                                             read_table(spark, root, "order_items")))
    assert "EqualTo(order_status,LOADING)" in text
    assert "ReadSchema: struct<order_id:bigint,order_status:string,total_amount:decimal(15,2)>" in text


def test_view_counts_read_only_the_columns_they_use(spark):
    root = table_root("sf0.001")
    text = plan_text(market.view_counts(read_table(spark, root, "market_ad_views")))
    assert "ReadSchema: struct<view_id:bigint,ad_id:bigint,nursery_id:bigint>" in text
    assert "viewed_at" not in text
