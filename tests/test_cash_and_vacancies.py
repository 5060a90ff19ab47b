"""Cash application, vacancy curve, rollup, rent waterfall, tie-out breaks, calendar and repair times against direct computations."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rentroll.functions.dates import AsOf
from rentroll.operators import leasing, maintenance, reconcile
from rentroll.plans.portfolio import Portfolio
from support import d


@pytest.fixture(scope="module")
def portfolio(spark):
    return Portfolio.from_path(spark, data_dir("sf0.01"))


def test_cash_is_applied_first_in_first_out(spark):
    rng = random.Random(1)
    day = lambda: d("2026-01-01") + dt.timedelta(days=rng.randint(0, 9))
    cents = lambda low: Decimal(rng.randint(low, 400)) / 100
    payments = [(f"P{rng.choice('ab')}", f"T{rng.randint(1, 9)}", f"PAY{i:03}", day(), cents(-99)) for i in range(150)]
    debts = [(f"P{rng.choice('ab')}", f"T{rng.randint(1, 9)}", f"CHG{i % 120:03}", day(), cents(1)) for i in range(150)]
    expected = []
    for account in {p[:2] for p in payments}:
        number, owed = 0, [list(x[3:1:-1]) + [x[4]] for x in debts if x[:2] == account]
        owed.sort()
        for _, _, payment, paid_on, left in sorted((p for p in payments if p[:2] == account), key=lambda p: (p[3], p[2])):
            while left > 0 and owed:
                due, charge, open_ = owed[0]
                used = min(left, open_)
                left, owed[0][2], number = left - used, open_ - used, number + 1
                expected.append((*account, number, payment, paid_on, charge, due, used, left, open_ - used))
                if not owed[0][2]:
                    owed.pop(0)
    money = spark.createDataFrame(payments, "property_id string, tenant_id string, payment_id string, payment_date date, unapplied_amount decimal(18,2)")
    owing = spark.createDataFrame(debts, "property_id string, tenant_id string, charge_id string, due_date date, outstanding_balance decimal(18,2)")
    got = reconcile.apply_open_cash(money, owing).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(got) > 100


def test_vacancies_still_open_stay_at_risk(spark):
    episodes = spark.createDataFrame([("M", "A", 10), ("M", "A", 10), ("M", "A", 30), ("M", "B", 5)], "market_id string, property_class string, vacancy_days int")
    leases = spark.createDataFrame(
        [
            ("L1", "P", "U1", d("2025-01-01"), d("2026-06-10"), "turned_over"),  # empty for 20 days
            ("L2", "P", "U2", d("2025-01-01"), d("2026-06-25"), "pending"),  # empty for 5 days
            ("L3", "P", "U2", d("2026-07-05"), d("2027-06-25"), "pending"),  # starts after the date
            ("L4", "P", "U3", d("2025-01-01"), d("2026-05-01"), "turned_over"),  # let again
            ("L5", "P", "U3", d("2026-06-01"), d("2027-06-01"), "pending"),
            ("L6", "P", "U4", d("2025-01-01"), d("2026-05-01"), "renewed"),
            ("L7", "P", "U5", d("2025-01-01"), d("2026-05-01"), "turned_over"),  # no longer a unit
            ("L8", "Q", "U6", d("2025-01-01"), d("2026-05-01"), "turned_over"),  # property sold
        ],
        "lease_id string, property_id string, unit_id string, lease_start_date date, lease_end_date date, lease_outcome string",
    )
    span = "active_from date, active_to date"
    properties = spark.createDataFrame([("P", "M", "A", d("2020-01-01"), None), ("Q", "M", "A", d("2020-01-01"), d("2026-06-01"))], f"property_id string, market_id string, property_class string, {span}")
    units = spark.createDataFrame([(f"U{i}", True, d("2020-01-01"), d("2026-01-01") if i == 5 else None) for i in range(1, 7)], f"unit_id string, is_rentable boolean, {span}")
    curve = leasing.vacancy_duration_curve(episodes, leases, properties, units)
    assert {tuple(r)[:5]: round(r.still_vacant_share, 9) for r in curve.collect()} == {
        ("M", "A", 10, 2, 4): 0.5, ("M", "A", 30, 1, 1): 0.0, ("M", "B", 5, 1, 1): 0.0,
    }


def test_every_level_of_the_rollup_is_its_own_sum(portfolio):
    rows = portfolio.portfolio_rollup.collect()
    pnl = portfolio.property_pnl_monthly.collect()
    levels = {"portfolio": (), "market": ("market_id",), "class": ("property_class",), "market_class": ("market_id", "property_class"), "property": ("market_id", "property_class", "property_id")}
    for level, names in levels.items():
        expected = defaultdict(lambda: [0, 0, 0, 0, 0])
        for r in pnl:
            own = expected[(r.performance_month, *(r[n] for n in names))]
            for i, x in enumerate((r.operating_revenue, r.noi, r.budget_noi, 1, r.stated_unit_count)):
                own[i] += x
        got = {(r.performance_month, *(r[n] for n in names)): r for r in rows if r.level == level and r.account_code is None}
        assert got.keys() == expected.keys()
        for key, (revenue, noi, budget, properties, units) in expected.items():
            r = got[key]
            assert (r.operating_revenue, r.noi, r.budget_noi, r.property_count) == (revenue, noi, budget, properties)
            assert r.noi_favorable_variance == noi - budget and r.noi_per_unit == pytest.approx(float(noi) / units)
            assert r.noi_margin == (pytest.approx(float(noi / revenue)) if revenue else None)
        accounts = defaultdict(int)
        for r in rows:
            if r.level == level and r.account_code is not None:
                accounts[(r.performance_month, *(r[n] for n in names))] += r.noi
        assert accounts == {key: noi for key, (_, noi, *_) in expected.items()}


def test_control_breaks_add_up_to_the_controls(portfolio):
    breaks = portfolio.trace_control_breaks.collect()
    assert breaks and all(r.difference_amount == r.ledger_amount - r.subledger_amount != 0 for r in breaks)
    controls = {r.check_id: r.difference_amount for r in portfolio.financial_controls.collect()}
    for check in ("cash_receipts_to_payments", "rental_revenue_to_charges"):
        assert abs(sum(r.difference_amount for r in breaks if r.check_id == check)) == controls[check]


def test_rent_waterfall_starts_from_occupied_and_vacant_days(spark):
    span = "active_from date, active_to date"
    properties = spark.createDataFrame([("P", "Name", "M", "A", d("2020-01-01"), None), ("Q", "New", "M", "A", d("2026-05-31"), None)], f"property_id string, property_name string, market_id string, property_class string, {span}")
    units = spark.createDataFrame(
        [("U1", "P", Decimal(1000), True, d("2026-05-11"), None), ("U2", "P", Decimal(310), True, d("2026-06-01"), d("2026-06-15")), ("U3", "Q", Decimal(100), True, d("2020-01-01"), None), ("U4", "P", Decimal(9), False, d("2020-01-01"), None)],
        f"unit_id string, property_id string, market_rent decimal(18,2), is_rentable boolean, {span}",
    )
    leases = spark.createDataFrame([("U1", d("2026-05-21"), d("2026-06-10"), None, None), ("U1", d("2026-06-05"), d("2026-06-20"), None, None)], "unit_id string, lease_start_date date, lease_end_date date, move_in_date date, move_out_date date")
    cash = spark.createDataFrame([("P", d("2026-06-01"), Decimal(900), Decimal(50), Decimal(600), Decimal(300))], "property_id string, performance_month date, charges_net_of_credits decimal(18,2), approved_credit_amount decimal(18,2), allocated_payment_amount decimal(18,2), outstanding_charge_balance decimal(18,2)")
    found = leasing.potential_rent_to_cash(properties, units, leases, cash)
    got = {(r.property_id, r.month_start_date.month): tuple(map(str, tuple(r)[5:])) for r in found.collect()}
    assert got == {
        ("P", 5): ("677.42", "322.58", "354.84", "0.00", "0.00", "0.00", "0.00"),
        ("P", 6): ("1155.00", "488.33", "-283.33", "950.00", "50.00", "300.00", "600.00"),
        ("Q", 5): ("3.23", "3.23", "0.00", "0.00", "0.00", "0.00", "0.00"),
        ("Q", 6): ("100.00", "100.00", "0.00", "0.00", "0.00", "0.00", "0.00"),
    }


def test_rent_waterfall_covers_the_occupancy_months(portfolio):
    daily = portfolio.daily_occupancy.select("property_id", F.trunc("occupancy_date", "month").alias("month_start_date")).distinct()
    months = portfolio.potential_rent_to_cash.select("property_id", "month_start_date")
    assert months.count() == daily.count() and months.exceptAll(daily).count() == 0


def test_calendar_counts_every_day(portfolio):
    days = portfolio.portfolio_calendar.orderBy("date_key").collect()
    assert [r.date_key for r in days] == [d("2023-07-01") + dt.timedelta(days=i) for i in range(1461)]
    starts, cash = defaultdict(int), defaultdict(int)
    for r in portfolio.clean_leases.select("lease_start_date").collect():
        starts[r[0]] += 1
    for r in portfolio.clean_payments.where("payment_status = 'posted'").select("payment_date", "payment_amount").collect():
        cash[r[0]] += r[1]
    for r in days:
        assert (r.lease_starts, r.cash_received) == (starts[r.date_key], cash[r.date_key])
        assert (r.calendar_year, r.month_number, r.iso_day_of_week) == (r.date_key.year, r.date_key.month, r.date_key.isoweekday())
        assert r.is_weekend == (r.iso_day_of_week > 5) and r.month_name == r.date_key.strftime("%B")
    assert [r.date_key for r in days if r.is_analytics_cutoff] == [d("2026-06-30")]


def test_repair_time_ranks_are_within_one_percent(spark):
    rng = random.Random(9)
    months = [dt.datetime(2025, 5 + i % 3, 3) for i in range(60_000)]
    rows = [(m, "hvac", "high", rng.expovariate(0.1)) for m in months] + [(months[0], "hvac", "low", 7.0), (None, "hvac", "low", None)]
    performance = spark.createDataFrame(rows, "valid_closed_at timestamp_ntz, category string, priority string, resolution_hours double")
    policy = spark.createDataFrame([("high", 24, d("2020-01-01")), ("high", 30, d("2021-01-01"))], "priority string, resolution_target_hours int, effective_from date")
    got = {(r.month_start_date, r.window_months, r.priority): r for r in maintenance.repair_time_percentiles(performance, policy, AsOf.of(None)).collect()}
    # A window of twelve months also has rows for months without orders of their own.
    assert len(got) == (3 + 14) + (1 + 12)
    for (month, length, priority), r in got.items():
        closed = sorted(h for m, _, p, h in rows if h and p == priority and (m.date().replace(day=1) == month if length == 1 else 0 <= (month.year - m.year) * 12 + month.month - m.month < 12))
        assert r.closed_count == len(closed) and r.resolution_target_hours == (30 if priority == "high" else None)
        for hours, p in ((r.median_hours, 0.5), (r.p90_hours, 0.9)):
            assert sum(h <= hours for h in closed) >= (p - 0.01) * len(closed) and sum(h < hours for h in closed) <= (p + 0.01) * len(closed)
