"""Data-quality checks on seeded violations, source validation, positions and plan shape."""

import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from rentroll.functions.ranking import with_position
from rentroll.operators import quality
from rentroll.plans import jobs
from rentroll.sources import reader
from support import d, raw


def _raw_set(spark):
    return reader.read_sources(spark, data_dir("sf0.001"))


def test_checks_catch_seeded_violations(spark):
    tables = _raw_set(spark)
    tables["tenants"] = tables["tenants"].unionByName(tables["tenants"].limit(1))
    tables["leases"] = raw(spark, "leases", [
        {"lease_id": "L-X", "unit_id": "NO-SUCH-UNIT", "tenant_id": "NO-SUCH-TENANT",
         "outcome": " Exploded ", "lease_start_date": d("2025-01-01")},
    ])
    tables["service_vendors"] = tables["service_vendors"].withColumn("active_to", F.lit(None).cast("date"))
    unique = quality.check_unique(tables).filter(F.col("table_name") == "tenants").collect()
    assert len(unique) == 1 and unique[0].occurrences == 2
    orphans = {(r.child, r.key_value) for r in quality.check_relationship(tables).collect()}
    assert ("leases.unit_id", "NO-SUCH-UNIT") in orphans and ("leases.tenant_id", "NO-SUCH-TENANT") in orphans
    bad = {(r.table_name, r.value) for r in quality.check_accepted_values(tables).collect()}
    assert ("leases", "exploded") in bad
    nulls = {(r.table_name, r.column_name) for r in quality.check_not_null(tables).collect()}
    assert ("leases", "lease_end_date") in nulls and ("leases", "monthly_rent") in nulls
    empty = {(r.table_name, r.column_name) for r in quality.check_at_least_one(tables).collect()}
    assert ("service_vendors", "active_to") in empty and ("leases", "move_in_date") in empty


def test_delivery_codes_pass_and_empty_columns_are_really_empty(spark):
    tables = _raw_set(spark)
    assert quality.check_accepted_values(tables).count() == 0
    for r in quality.check_at_least_one(tables).collect():
        assert tables[r.table_name].filter(F.col(r.column_name).isNotNull()).count() == 0


def test_diff_tables_reports_every_kind_of_difference(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0), (3, "z", 3.0)], "k int, s string, v double")
    b = spark.createDataFrame([(1, "x", 1.0 + 1e-12), (2, "Y", 2.0), (4, "w", 4.0)], "k int, s string, v double")
    rows = {(r.diff_kind, r.key_text, r.column_name) for r in quality.diff_tables(spark, a, b, ["k"]).collect()}
    assert rows == {("value", "2", "s"), ("only_in_a", "3", None), ("only_in_b", "4", None)}
    c = b.withColumn("v", F.col("v").cast("float"))
    kinds = {r.diff_kind for r in quality.diff_tables(spark, a, c, ["k"]).collect()}
    assert "schema" in kinds


def test_rebuild_with_other_partitioning_is_identical(spark):
    assert jobs.compare_rebuilds(spark, data_dir("sf0.001")).count() == 0


def test_missing_column_stops_the_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = reader.read_sources(spark, data_dir("sf0.001"))
    for name, df in src.items():
        out = df.drop("tenant_name") if name == "tenants" else df
        if name == "budgets":
            out = out.withColumn("budget_amount", F.col("budget_amount").cast("double"))
        out.write.parquet(os.path.join(folder, f"{name}.parquet"))
    problems = sorted(
        (p.table_name, p.column_name, p.actual_type, p.problem)
        for p in reader.validate_source_schemas(spark, folder).collect()
    )
    assert problems == [
        ("budgets", "budget_amount", "double", "type_mismatch"),
        ("tenants", "tenant_name", None, "missing"),
    ]
    with pytest.raises(reader.SourceSchemaError):
        reader.read_sources(spark, folder)
    # A mistyped column is read with its declared type.
    typed = reader.read_sources(spark, folder, ("budgets",))["budgets"]
    assert dict(typed.dtypes)["budget_amount"] == "decimal(18,2)"


def test_positions_equal_a_global_row_number(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 50), None if rng.random() < 0.1 else rng.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "id int, g int, x double")
    order = [F.desc_nulls_last("x"), F.asc("g"), F.asc("id")]
    got = with_position(df, order, "pos", partitions=7)
    want = df.withColumn("want", F.row_number().over(Window.orderBy(*order)))
    assert got.join(want, ["id"]).filter(F.col("pos") != F.col("want")).count() == 0
    assert sorted(r.pos for r in got.collect()) == list(range(1, 5001))


def test_plans_use_no_python_udfs_or_cartesian_products(spark):
    folder = data_dir("sf0.001")
    for name in ["daily_occupancy", "backlog_monthly", "recurring_issues", "clean_leases",
                 "occupancy_scenario", "financial_controls", "category_monthly"]:
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_filters_reach_the_parquet_scan(spark):
    plan = jobs.ledger_drillthrough(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(gl_entry_id)" in plan or "PushedFilters: [IsNotNull(" in plan
    assert "ReadSchema: struct<gl_entry_id:string" in plan and "work_order_id" not in plan.split("ReadSchema: struct<gl_entry_id")[1].split(">")[0]


def test_rent_benchmark_cleaning_keeps_valid_rows(spark):
    from rentroll.operators.clean import clean_rent_benchmarks
    from rentroll.operators.conform import dim_rent_benchmarks

    df = spark.createDataFrame(
        [(" m1 ", "ca", " Alameda ", 2, 2026, Decimal("2100.00"), "two rooms", "u", "s", "r", None, True),
         ("m1", "CA", "Alameda", -1, 2026, Decimal("1.00"), None, None, "s", "r", None, True),
         (None, "CA", "X", 1, 2026, Decimal("1.00"), None, None, "s", "r", None, True)],
        "market_id string, state_code string, county_name string, bedrooms int, fiscal_year int, "
        "fmr_amount decimal(18,2), benchmark_label string, source_url string, source_system string, source_record_id string, "
        "source_loaded_at timestamp_ntz, is_synthetic boolean",
    )
    out = dim_rent_benchmarks(clean_rent_benchmarks(df)).collect()
    assert [(r.benchmark_key, r.market_id, r.county_name) for r in out] == [("M1|2026|2", "M1", "Alameda")]


def test_positions_with_adaptive_partition_count(spark):
    df = spark.range(3000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("x"))
    got = with_position(df, [F.desc("x"), F.asc("id")], "pos")
    want = df.withColumn("want", F.row_number().over(Window.orderBy(F.desc("x"), F.asc("id"))))
    assert got.join(want, ["id"]).filter(F.col("pos") != F.col("want")).count() == 0
