"""Ranges answered from daily summaries equal those counted from the orders."""

import datetime as dt

from pyspark.sql import functions as F

from larder import jobs
from larder.plans import activity


def check(found, orders):
    """Compare every range with a plain count; ``orders`` are rows of the order fact."""
    dates = {o.order_date for o in orders}
    assert {(r.range_end, r.window_days) for r in found} == {(d, w) for d in dates for w in (7, 28, 91)} and len(found) == 3 * len(dates)
    for r in found:
        inside = [o for o in orders if r.range_end - dt.timedelta(r.window_days) < o.order_date <= r.range_end]
        assert r.orders == len({o.order_id for o in inside}) and r.customers == len({o.customer_id for o in inside})
        assert r.revenue == sum(o.total_amount for o in inside)
        for beyond in (sum(o.total_amount < r.median_order_value for o in inside), sum(o.total_amount > r.median_order_value for o in inside)):
            assert beyond <= 0.51 * len(inside)


def test_ranges_match_plain_counts(spark, sample_dir):
    check(jobs.trailing_sales_activity(spark, sample_dir).collect(), jobs.silver_orders(spark, sample_dir).collect())


def test_late_orders_change_only_their_dates_and_count_once(spark, sample_dir, tmp_path):
    orders = jobs.silver_orders(spark, sample_dir)
    late = F.crc32(F.col("order_id").cast("binary")) % 10 == 0
    folder = str(tmp_path)
    for version, part in ((1, ~late), (2, late), (2, late)):
        activity.add_orders(spark, orders.where(part), folder, version)
    check(activity.trailing_activity(spark, folder).collect(), orders.collect())
