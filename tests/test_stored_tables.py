"""Jobs store their tables, and a second run on the same folder updates them."""

import pytest

from larder import jobs
from larder.plans import facts, landing, refresh
from larder.sources.tables import read_table, table_path, write_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_sales_are_stored_by_date(spark, sample_dir, tmp_path):
    target = str(tmp_path)
    got = jobs.daily_sales_summary(spark, sample_dir, target)
    dates = {p.name for p in (tmp_path / "daily_sales_summary").iterdir() if p.name.startswith("order_date=")}
    assert dates == {f"order_date={r.order_date}" for r in got.collect()}


def test_second_run_resumes_streams_and_updates_dimensions(spark, sample_dir, tmp_path):
    for job in (jobs.stream_fact_orders, jobs.stream_daily_sales, jobs.upsert_dim_restaurants):
        first = [r[:5] for r in rows(job(spark, sample_dir, str(tmp_path)))]
        assert first and first == [r[:5] for r in rows(job(spark, sample_dir, str(tmp_path)))]


def test_rules_do_not_parse_json_again(spark, sample_dir):
    plan = jobs.silver_orders(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_published_tables_carry_layer_and_rows(spark, sample_dir, tmp_path):
    report = {r.table_name: r for r in jobs.publish_catalog_tables(spark, sample_dir, str(tmp_path / "a")).collect()}
    assert len(report) == 15
    assert report["daily_sales_summary"].partition_columns == ["order_date"] and report["daily_sales_summary"].quality == "gold"
    assert report["fact_orders"].rows == jobs.silver_orders(spark, sample_dir).count()
    assert "lines" in spark.read.parquet(str(tmp_path / "a/_parsed/orders_with_lines")).columns
    again = jobs.publish_catalog_tables(spark, sample_dir, str(tmp_path / "b")).collect()
    assert rows(spark.createDataFrame(again)) == rows(spark.createDataFrame(list(report.values())))


def test_refresh_builds_both_order_facts_from_lines_parsed_once(spark, sample_dir, tmp_path, monkeypatch):
    seen = []
    for name in ("fact_orders", "fact_order_items"):
        build = getattr(facts, name)
        monkeypatch.setattr(facts, name, lambda orders, build=build: seen.append("lines" in orders.columns) or build(orders))
    report = {r.table_name: r.rows for r in refresh.refresh_all(spark, sample_dir, str(tmp_path)).collect()}
    assert seen == [True, True]
    assert report["fact_orders"] == jobs.silver_orders(spark, sample_dir).count()


def test_second_refresh_adds_new_orders_to_the_facts_and_keeps_the_rest(spark, sample_dir, tmp_path):
    source, warehouse = str(tmp_path / "source"), tmp_path / "warehouse"
    for name in ("restaurants", "menu_items", "menu_snapshots", "customers", "historical_orders", "order_messages", "reviews", "review_answers"):
        write_table(read_table(spark, sample_dir, name), table_path(source, name))
    builds = {"fact_orders": jobs.silver_orders, "fact_order_items": jobs.silver_order_items}
    files = lambda: {name: {p.name for p in (warehouse / "silver" / name).glob("*.parquet")} for name in builds}
    refresh.refresh_all(spark, source, str(warehouse))
    first = files()
    late = read_table(spark, sample_dir, "historical_orders").limit(3).selectExpr("* except (order_id)", "concat('LATE-', order_id) order_id")
    write_table(late, table_path(source, "historical_orders"), mode="append")
    refresh.refresh_all(spark, source, str(warehouse))
    for name, build in builds.items():
        assert first[name] and first[name] < files()[name]
        assert rows(spark.read.parquet(str(warehouse / "silver" / name))) == rows(build(spark, source))


def test_failed_table_is_reported_and_stops_only_what_needs_it(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.createDataFrame([], "restaurant_id string, name string").write.parquet(f"{source}/restaurants.parquet")
    report = landing.land_source_snapshots(spark, source, str(tmp_path / "bronze"), ["reviews", "restaurants"])
    assert rows(report) == [("restaurants", 0, "ok"), ("reviews", 0, "failed")]
    with pytest.raises(refresh.RefreshError, match="customer_360"):
        refresh.refresh_all(spark, source, str(tmp_path / "warehouse"))
