"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import os

import pytest

from larder import jobs
from larder.plans import oracle
from tests import compare

NAMES = oracle.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sample_dir, name):
    got = compare.spark_rows(getattr(jobs, name)(spark, sample_dir))
    want = compare.duck_rows(compare.duck(sample_dir), oracle.query_sql(name))
    assert got == want, compare.diff(got, want)


ODD_NAMES = ["fact_orders", "fact_order_items", "fact_reviews", "daily_sales_summary", "customer_360",
             "quality_rule_report", "repeated_orders", "orphan_order_references", "undecodable_messages",
             "apply_customer_changes", "menu_price_history", "customer_cohort_retention", "customer_history",
             "item_review_scorecard", "items_bought_together", "menu_item_daily_sales"]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd sample")
    got = compare.spark_rows(getattr(jobs, name)(spark, odd_dir))
    want = compare.duck_rows(compare.duck(odd_dir), oracle.query_sql(name))
    assert got == want, compare.diff(got, want)
