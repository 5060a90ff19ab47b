"""Rent roll and account statements on made-up rows and against the reports they must agree with."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from rentroll.operators import clean, conform, leasing
from rentroll.plans.portfolio import Portfolio
from support import d, raw


def test_rent_roll_picks_the_latest_lease_and_keeps_vacant_units(spark):
    props = clean.clean_properties(raw(spark, "rental_properties", [
        {"property_id": "P1", "property_name": "Elm", "market_id": "M", "property_class": "B",
         "unit_count": 2, "active_from": d("2020-01-01")}]))
    units = conform.dim_units(clean.clean_units(raw(spark, "rental_units", [
        {"unit_id": u, "property_id": "P1", "unit_number": u, "market_rent": Decimal("1000.00"),
         "is_rentable": True, "active_from": d("2020-01-01"), "active_to": to}
        for u, to in (("U1", None), ("U2", None), ("U3", d("2026-06-29")))])), props)
    leases = spark.createDataFrame([
        ("L1", "U1", "T1", d("2025-07-01"), d("2026-07-31"), None, None, Decimal("900.00")),
        ("L3", "U1", "T2", d("2026-06-01"), d("2027-05-31"), None, None, Decimal("950.00")),
        ("L2", "U1", "T9", d("2026-06-01"), d("2027-05-31"), None, None, Decimal("960.00")),
        ("L4", "U2", "T1", d("2026-01-01"), d("2026-12-31"), None, d("2026-06-29"), Decimal("800.00")),
    ], "lease_id string, unit_id string, tenant_id string, lease_start_date date, lease_end_date date, "
       "move_in_date date, move_out_date date, monthly_rent decimal(18,2)")
    tenants = spark.createDataFrame([("T1", "Ann"), ("T2", "Bo")], "tenant_id string, tenant_name string")
    balances = spark.createDataFrame(
        [("L2", Decimal("10.00")), ("L2", Decimal("-4.00"))], "lease_id string, ending_ar_balance decimal(18,2)")
    rows = {r.unit_id: r for r in leasing.rent_roll(props, units, leases, tenants, balances).collect()}
    assert set(rows) == {"U1", "U2"}
    home = rows["U1"]
    assert (home.lease_id, home.tenant_id, home.tenant_name) == ("L2", "T9", None)
    assert home.rent_gap == Decimal("40.00") and home.account_balance == Decimal("6.00")
    assert rows["U2"].occupancy_status == "vacant"
    assert rows["U2"].lease_id is None and rows["U2"].account_balance is None and rows["U2"].rent_gap is None


def test_both_agree_with_occupancy_and_receivables(spark):
    p = Portfolio.from_path(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    counted = p.rent_roll.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("lease_id").alias("o")).collect()
    daily = p.daily_occupancy.filter("occupancy_date = analytics_as_of_date").collect()
    assert {(r.property_id, r.n, r.o) for r in counted} == {
        (r.property_id, r.active_rentable_units, r.occupied_units) for r in daily}

    account = ["property_id", "tenant_id", "lease_id"]
    last = p.tenant_statement.groupBy(*account).agg(F.max_by("balance_after", "line_number").alias("b"))
    wrong = last.join(p.reconcile_receivables, account, "full").filter(~F.col("b").eqNullSafe(F.col("ending_ar_balance")))
    assert wrong.count() == 0
