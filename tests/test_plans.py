"""The warehouse build, the release gate and the dashboards against the individual jobs."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from rentroll.plans import dashboards, jobs, release
from rentroll.plans.portfolio import Portfolio
from rentroll.plans.warehouse import LAYERS, build_portfolio_warehouse
from rentroll.sources import sink


def test_warehouse_publishes_every_table_with_the_jobs_row_counts(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    built = {r.table_name: (r.layer, r.row_count) for r in build_portfolio_warehouse(spark, folder, out).collect()}
    assert len(built) == sum(len(names) for _, names in LAYERS) == 45
    for name, (layer, count) in built.items():
        assert count == getattr(jobs, name)(spark, folder).count(), name
        assert spark.read.parquet(os.path.join(out, layer, name)).count() == count
    assert spark.read.parquet(os.path.join(out, "release", "release_checks")).count() == 18
    # A rerun into the same folder replaces every table with identical rows.
    again = {r.table_name: r.row_count for r in build_portfolio_warehouse(spark, folder, out).collect()}
    assert again == {k: v[1] for k, v in built.items()}


def test_release_follows_the_blocking_checks(spark):
    rows = lambda n: spark.range(n)
    released = release.summarise({"check_not_null": rows(0), "check_relationship": rows(3)}).collect()
    assert {(r.check_name, r.violation_count, r.is_blocking, r.is_released) for r in released} == {
        ("check_not_null", 0, True, True), ("check_relationship", 3, False, True),
    }
    blocked = release.summarise({"check_not_null": rows(1), "check_relationship": rows(0)}).collect()
    assert not any(r.is_released for r in blocked)


def test_a_report_shows_a_refreshed_delivery(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    payments = spark.read.parquet(os.path.join(data_dir("sf0.001"), "payments.parquet"))
    few = payments.where("amount > 0").orderBy("payment_id").limit(5)
    payments.write.parquet(os.path.join(out, "payments"))
    before = jobs.clean_payments(spark, out).count()
    few.write.mode("overwrite").parquet(os.path.join(out, "payments"))
    assert before > 5 == jobs.clean_payments(spark, out).count()


def test_a_dominant_month_is_published_in_several_files(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    df = spark.range(400_000).selectExpr("if(id % 10 = 0, 2, 1) as month", "uuid() as x")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        sink.publish(spark, df, out, ["month"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(os.path.join(out, "month=1")) if f.endswith(".parquet")]) > 2


def test_benchmark_keys_occur_once(spark):
    benchmarks = jobs.dim_rent_benchmarks(spark, data_dir("odd"))
    assert benchmarks.count() == benchmarks.select("benchmark_key").distinct().count() > 0


def test_worklists_are_in_working_order(spark):
    folder = data_dir("sf0.001")
    leases = jobs.expiring_lease_worklist(spark, folder).orderBy("worklist_position").collect()
    keys = [(r.successor_lease_id is not None, r.days_to_expiration, r.contractual_monthly_rent, r.lease_id) for r in leases]
    assert keys == sorted(keys) and [r.worklist_position for r in leases] == list(range(1, len(leases) + 1))
    debts = jobs.unpaid_charge_worklist(spark, folder).orderBy("worklist_position").collect()
    keys = [(-r.days_past_due, -r.outstanding_balance, r.charge_id) for r in debts]
    assert debts and keys == sorted(keys)


def test_dashboard_panels_carry_the_report_rows(spark):
    p = Portfolio.from_path(spark, data_dir("sf0.01"))
    panels = dashboards.operations_panels(p)
    served = dashboards.serve(panels).collect()
    for name, df in panels.items():
        rows = sorted(json.dumps(json.loads(r.row_json), sort_keys=True) for r in served if r.panel == name)
        direct = sorted(json.dumps(json.loads(x), sort_keys=True) for x in df.select(F.to_json(F.struct(*df.columns))).toPandas().iloc[:, 0]) if df.count() else []
        assert rows == direct, name


def test_property_scope_filters_every_scoped_panel(spark):
    p = Portfolio.from_path(spark, data_dir("sf0.01"))
    some = [r.property_id for r in jobs.active_properties(spark, data_dir("sf0.01")).limit(2).collect()]
    names = {r.property_name for r in p.clean_properties.filter(F.col("property_id").isin(some)).collect()}
    worklist = dashboards.leasing_panels(p, some)["worklist"].collect()
    assert worklist and {r.property_name for r in worklist} <= names


def test_reports_for_an_early_date_or_an_unknown_property_are_empty(spark):
    import datetime as dt

    folder = data_dir("sf0.001")
    early = dt.date(2020, 1, 31)
    assert jobs.variance_ranking(spark, folder, date=early).count() == 0
    assert jobs.top_review_items(spark, folder, date=early).count() == 0
    assert jobs.scope_latest_month(spark, folder, property_ids=["NO-SUCH-PROPERTY"]).count() == 0
    [kpi] = jobs.financial_kpis(spark, folder, property_ids=["NO-SUCH-PROPERTY"]).collect()
    assert kpi.performance_month is None and kpi.noi is None and kpi.noi_margin is None
    # The month is chosen before the property filter, so a real property keeps the latest month.
    latest = jobs.scope_latest_month(spark, folder).first().performance_month
    some = jobs.active_properties(spark, folder).first().property_id
    rows = jobs.scope_latest_month(spark, folder, property_ids=[some]).collect()
    assert all(r.performance_month == latest for r in rows)
