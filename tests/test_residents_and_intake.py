"""Stays, arrears by month, market rents, intake and published dimensions, on made-up rows and against the
reports they must agree with."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from rentroll.operators import leasing
from rentroll.operators.clean import clean_charges
from rentroll.plans import intake, jobs
from rentroll.plans.portfolio import Portfolio
from rentroll.plans.warehouse import publish_dimensions
from rentroll.sources.sink import fresh_folder
from support import d, raw, ts


def test_a_stay_follows_renewals_through_branches_and_loops(spark):
    def lease(key, before, tenant, start, end, rent):
        return key, before, tenant, d(start), d(end), Decimal(rent)

    leases = spark.createDataFrame([
        lease("L3", None, "T1", "2023-01-01", "2023-12-31", "900.00"),
        lease("L1", "L3", "T1", "2024-01-01", "2024-12-31", "950.00"),
        lease("L2", "L1", "T1", "2025-01-01", "2025-12-31", "990.00"),
        lease("L4", "L1", "T1", "2025-01-01", "2026-12-31", "980.00"),
        lease("L5", "L4", "T2", "2027-01-01", "2027-12-31", "999.00"),
        lease("M1", "M2", "T3", "2023-01-01", "2023-12-31", "10.00"),
        lease("M2", "M1", "T3", "2024-01-01", "2024-12-31", "8.00"),
        lease("N1", "gone", None, "2024-01-01", "2024-12-31", "7.00"),
    ], "lease_id string, renewal_of_lease_id string, tenant_id string, lease_start_date date, "
       "lease_end_date date, monthly_rent decimal(18,2)")
    found = {r.stay_id: tuple(r)[1:] for r in leasing.resident_stays(leases).collect()}
    assert found == {
        "L1": ("T1", 4, d("2023-01-01"), d("2026-12-31"), Decimal("900.00"), Decimal("980.00"), Decimal("80.00")),
        "L5": ("T2", 1, d("2027-01-01"), d("2027-12-31"), Decimal("999.00"), Decimal("999.00"), Decimal("0.00")),
        "M1": ("T3", 2, d("2023-01-01"), d("2024-12-31"), Decimal("10.00"), Decimal("8.00"), Decimal("-2.00")),
        "N1": (None, 1, d("2024-01-01"), d("2024-12-31"), Decimal("7.00"), Decimal("7.00"), Decimal("0.00")),
    }


def test_arrears_move_as_ageing_shows_them_on_each_day(spark):
    folder = data_dir("sf0.001")
    found = Portfolio.from_path(spark, folder, "2026-04-15").delinquency_migration.collect()
    assert max(r.month_end for r in found) == d("2026-03-31")
    assert min(r.month_end for r in found) == d("2023-08-31")

    def state(day):
        rows = Portfolio.from_path(spark, folder, day).delinquency_aging.groupBy("tenant_id").agg(
            F.max_by("aging_bucket", "days_past_due").alias("b"), F.sum("outstanding_balance").alias("v")).collect()
        return {r.tenant_id: (r.b, r.v) for r in rows}

    before, after = state("2026-02-28"), state("2026-03-31")
    expected = {}
    for tenant in before.keys() | after.keys():
        a, b = before.get(tenant, ("none", 0)), after.get(tenant, ("none", 0))
        n, x, y = expected.get((a[0], b[0]), (0, 0, 0))
        expected[a[0], b[0]] = (n + 1, x + a[1], y + b[1])
    assert {
        (r.from_bucket, r.to_bucket): (r.tenant_count, r.opening_balance, r.closing_balance)
        for r in found if r.month_end == d("2026-03-31")
    } == expected


def test_rents_beside_the_benchmark(spark):
    roll = spark.createDataFrame(
        [("P1", "U1", "L1", Decimal("900.00")), ("P1", "U2", "L2", Decimal("1100.00")),
         ("P1", "U3", "L3", Decimal("500.00")), ("P1", "U4", None, None), ("P1", "U5", "L5", Decimal("0.00"))],
        "property_id string, unit_id string, lease_id string, monthly_rent decimal(18,2)")
    properties = spark.createDataFrame([("P1", "M1")], "property_id string, market_id string")
    units = spark.createDataFrame(
        [("U1", 2), ("U2", 2), ("U3", None), ("U4", 2), ("U5", 0)], "unit_id string, bedrooms int")
    benchmarks = spark.createDataFrame(
        [("M1", 2, 2026, Decimal("1000.00"), "two"), ("M1", 2, 2025, Decimal("1.00"), "old"),
         ("M1", 0, 2026, Decimal("0.00"), "zero")],
        "market_id string, bedrooms int, fiscal_year int, fmr_amount decimal(18,2), benchmark_label string")
    found = leasing.rent_benchmark_comparison(roll, properties, units, benchmarks).collect()
    assert {r.bedrooms: tuple(r)[3:] for r in found} == {
        2: (2, 1000.0, Decimal("1000.00"), "two", 1.0, 1),
        None: (1, 500.0, None, None, None, None),
        0: (1, 0.0, Decimal("0.00"), "zero", None, 1),
    }


def test_rejected_rows_keep_their_columns_and_get_a_reason(spark):
    charge = {"charge_id": "C1", "charge_date": d("2026-01-01"), "due_date": d("2026-01-05"), "charge_type": "Rent",
              "amount": Decimal("5.00"), "approved_credit_amount": Decimal("0.00"), "source_record_id": "r1",
              "posted_at": ts("2026-01-01 00:00:00")}
    rows = raw(spark, "charges", [charge, charge, charge, charge | {"charge_id": "C2", "amount": Decimal("-5.00"),
                                                                  "approved_credit_amount": Decimal("1.00")},
                                  charge | {"charge_id": None}, charge | {"charge_id": "C3"}])
    found = intake.rejected_rows(rows, clean_charges(rows), "charges")
    assert found.columns == [*rows.columns, "reason"]
    assert sorted((r.charge_id or "", r.charge_type, r.reason) for r in found.collect()) == [
        ("", "Rent", "the charge has no id"),
        ("C1", "Rent", "the row repeats another one exactly"),
        ("C1", "Rent", "the row repeats another one exactly"),
        ("C2", "Rent", "the amount is negative though it is no write-off"),
    ]


def test_intake_accounts_for_every_row_of_files_and_folders(spark):
    folder, out = data_dir("sf0.001"), fresh_folder(spark, "intake")
    found = jobs.intake_delivery(spark, folder, out).collect()
    assert len({(r.table_name, r.row_id) for r in found}) == len(found) > 0
    assert all(r.reason and r.accepted_rows < r.delivered_rows for r in found)
    for table in intake.TABLES:
        delivered = spark.read.parquet(f"{folder}/{table}.parquet").count()
        accepted = spark.read.parquet(f"{out}/accepted/{table}").count()
        rejected = spark.read.parquet(f"{out}/quarantine/{table}").count()
        assert delivered == accepted + rejected, table
        assert rejected == sum(r.delivered_rows - r.accepted_rows for r in found if r.table_name == table)

    again = fresh_folder(spark, "delivery")
    for table in intake.TABLES:
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(f"{again}/{table}")
    assert sorted(map(str, jobs.intake_delivery(spark, again, fresh_folder(spark, "intake")).collect())) == sorted(map(str, found))


def test_dimensions_are_replaced_on_a_rerun(spark):
    out = fresh_folder(spark, "dimensions")
    p = Portfolio.from_path(spark, data_dir("sf0.001"))
    for _ in range(2):
        listed = publish_dimensions(p, out)
        assert listed.count() == p.clean_properties.count() + p.clean_tenants.count() + p.clean_vendors.count()
    assert spark.read.parquet(os.path.join(out, "dim_vendors")).columns == p.clean_vendors.columns
