"""Work-order rules on small made-up orders and event logs."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from rentroll.functions.dates import AsOf
from rentroll.operators import clean, conform, maintenance
from support import d, raw, ts

AS_OF = AsOf(dt.date(2026, 6, 30))


def _status_at(events, when):
    """Direct statement: status of the highest (sequence, time, id) event at or before `when`."""
    seen = [e for e in events if e[2] <= when]
    if not seen:
        return None
    return max(seen, key=lambda e: (e[3], e[2], e[0]))[1]


def test_status_intervals_match_direct_resolution(spark):
    rng = random.Random(3)
    events, snapshots = [], [dt.datetime(2025, 1, 1) + dt.timedelta(hours=7 * k) for k in range(120)]
    for order in range(200):
        base = dt.datetime(2025, 1, 1)
        for k in range(rng.randint(1, 5)):
            events.append((f"E{order}-{k}", rng.choice(["opened", "in_progress", "closed", "reopened"]),
                           base + dt.timedelta(hours=rng.randint(0, 800)), rng.randint(1, 4), f"W{order}"))
    df = spark.createDataFrame(events, "status_event_id string, work_order_status string, event_at timestamp_ntz, event_sequence int, work_order_id string")
    spans = maintenance.status_intervals(df).collect()
    by_order = {}
    for e in events:
        by_order.setdefault(e[4], []).append(e)
    for s in snapshots[::7]:
        for order, evs in by_order.items():
            current = [r for r in spans if r.work_order_id == order and r.event_at <= s
                       and (r.valid_until is None or s < r.valid_until)]
            expected = _status_at(evs, s)
            assert len(current) == (0 if expected is None else 1)
            if expected is not None:
                assert current[0].work_order_status == expected


def _setup(spark, orders, events):
    props = clean.clean_properties(raw(spark, "rental_properties", [
        {"property_id": "P1", "property_name": "Elm", "market_id": "M", "property_class": "B",
         "unit_count": 2, "active_from": d("2020-01-01")}]))
    units = conform.dim_units(clean.clean_units(raw(spark, "rental_units", [
        {"unit_id": "U1", "property_id": "P1", "unit_number": "1", "market_rent": Decimal("1.00"),
         "is_rentable": True, "active_from": d("2020-01-01")}])), props)
    vendors = clean.clean_vendors(raw(spark, "service_vendors", [
        {"vendor_id": "V1", "vendor_name": "Fixit", "active_from": d("2020-01-01")}]))
    wo = conform.conform_work_orders(clean.clean_work_orders(raw(spark, "work_orders", orders), vendors))
    ev = conform.conform_status_events(
        clean.clean_status_events(raw(spark, "work_order_status_history", events), wo), wo)
    policy = conform.dim_sla_policy(spark, AS_OF)
    perf = maintenance.work_order_performance(wo, ev, props, units, vendors, policy, AS_OF)
    return wo, ev, perf


def _order(wid, opened, priority="HIGH", **kw):
    row = {"work_order_id": wid, "property_id": "P1", "unit_id": "U1", "vendor_id": "V1",
           "opened_at": opened, "status": "open", "priority": priority, "category": "Plumbing",
           "maintenance_type": "Reactive", "labor_cost": Decimal("10.00"),
           "material_cost": Decimal("5.00"), "vendor_cost": Decimal("0.00")}
    row.update(kw)
    return row


def test_sla_flags_are_null_until_the_target_passes(spark):
    orders = [
        # Opened an hour before the cutoff, no response: the 4-hour target has not passed.
        _order("W1", ts("2026-06-30 23:00:00")),
        # Opened long before, never answered: missed.
        _order("W2", ts("2026-06-01 00:00:00")),
        # Answered in 3.5 hours and closed per the log in 20 hours: both met.
        _order("W3", ts("2026-06-10 00:00:00"), first_response_at=ts("2026-06-10 03:30:00"),
               status="closed", closed_at=ts("2026-06-11 09:00:00")),
        # Snapshot says closed but no events: closed without a valid close time.
        _order("W4", ts("2026-06-01 00:00:00"), status="closed", closed_at=ts("2026-06-02 00:00:00")),
    ]
    events = [
        {"status_event_id": "E1", "work_order_id": "W3", "status": "opened", "event_at": ts("2026-06-10 00:00:00"), "event_sequence": 1},
        {"status_event_id": "E2", "work_order_id": "W3", "status": "Closed", "event_at": ts("2026-06-10 20:00:00"), "event_sequence": 2},
    ]
    _, _, perf = _setup(spark, orders, events)
    got = {r.work_order_id: r for r in perf.collect()}
    assert got["W1"].response_sla_met is None and got["W1"].is_open_as_of_cutoff
    assert got["W2"].response_sla_met is False and got["W2"].resolution_sla_met is False
    assert got["W3"].response_sla_met is True and got["W3"].resolution_sla_met is True
    assert got["W3"].resolution_hours == 20.0 and got["W3"].valid_closed_at == ts("2026-06-10 20:00:00")
    assert got["W4"].latest_status == "closed" and got["W4"].valid_closed_at is None
    assert not got["W4"].is_open_as_of_cutoff and got["W4"].resolution_sla_met is False


def test_recurring_issue_takes_latest_close_then_smallest_id(spark):
    orders = [
        _order("A", ts("2026-03-01 00:00:00")),
        _order("B", ts("2026-03-02 00:00:00")),
        _order("C", ts("2026-04-01 00:00:00")),
        _order("P", ts("2026-03-03 00:00:00"), maintenance_type="preventive"),
        _order("D", ts("2026-09-01 00:00:00")),  # more than 90 days after any close
    ]
    closed = ts("2026-03-10 08:00:00")
    events = [
        {"status_event_id": "EA", "work_order_id": "A", "status": "closed", "event_at": closed, "event_sequence": 2},
        {"status_event_id": "EB", "work_order_id": "B", "status": "closed", "event_at": closed, "event_sequence": 2},
        {"status_event_id": "EP", "work_order_id": "P", "status": "closed", "event_at": ts("2026-03-20 00:00:00"), "event_sequence": 2},
    ]
    wo, ev, perf = _setup(spark, orders, events)
    rows = {r.work_order_id: r for r in maintenance.recurring_issues(perf, ev).collect()}
    assert set(rows) == {"C"}
    assert rows["C"].prior_work_order_id == "A" and rows["C"].days_since_prior_close == 22
    assert rows["C"].recurring_event_count == 1


def test_cost_decomposition_first_month_and_empty_prior_month(spark):
    orders = [
        _order("A", ts("2026-04-05 00:00:00")),
        _order("B", ts("2026-06-05 00:00:00"), priority="low"),
    ]
    _, _, perf = _setup(spark, orders, [])
    props = clean.clean_properties(raw(spark, "rental_properties", [
        {"property_id": "P1", "property_name": "Elm", "market_id": "M", "property_class": "B",
         "unit_count": 2, "active_from": d("2026-04-01")}]))
    units = conform.dim_units(clean.clean_units(raw(spark, "rental_units", [
        {"unit_id": "U1", "property_id": "P1", "unit_number": "1", "market_rent": Decimal("1.00"),
         "is_rentable": True, "active_from": d("2020-01-01")}])), props)
    monthly = maintenance.maintenance_monthly(perf, units, props, AS_OF)
    rows = {r.month_start_date: r for r in maintenance.cost_decomposition(perf, monthly).collect()}
    assert rows[d("2026-04-01")].primary_cost_driver == "no_prior_period"
    may, june = rows[d("2026-05-01")], rows[d("2026-06-01")]
    assert float(may.volume_cost_effect) == -15.0 and may.primary_cost_driver == "volume"
    # After a month without orders every effect is NULL; the residual is the whole change.
    assert june.volume_cost_effect is None and june.severity_mix_cost_effect is None
    assert float(june.decomposition_residual) == float(june.total_cost_change) == 15.0
    assert june.primary_cost_driver == "volume"


def test_vendors_are_compared_with_order_weighted_peers(spark):
    closed = ts("2026-06-02 00:00:00")

    def done(vendor, priority, count, hours, cost, met):
        return [(vendor, vendor, "hvac", priority, closed, hours, Decimal(cost), met)] * count

    perf = spark.createDataFrame(
        done("A", "low", 30, 10.0, "100.00", True) + done("B", "low", 20, 20.0, "200.00", False)
        + done("C", "low", 19, 90.0, "900.00", True) + done("A", "high", 20, 5.0, "50.00", True)
        + [("A", "A", "hvac", "low", None, None, Decimal("999.00"), False)],
        "vendor_id string, vendor_name string, category string, priority string, valid_closed_at timestamp_ntz, "
        "resolution_hours double, total_cost decimal(18,2), resolution_sla_met boolean")
    rows = {(r.vendor_id, r.priority): r for r in maintenance.vendor_scorecard(perf).collect()}
    a, b, c, alone = rows["A", "low"], rows["B", "low"], rows["C", "low"], rows["A", "high"]
    # Peers: 30 orders at 100 and 20 at 200 make 140; 10 and 20 hours make 14; 30 of 50 in time make 60 %.
    assert (a.comparison_status, a.comparable_completed_count, a.eligible_vendor_count) == ("comparable", 30, 2)
    assert [float(x) for x in (a.peer_average_cost_per_order, a.peer_average_resolution_hours,
                               a.peer_resolution_sla_compliance_pct)] == [140.0, 14.0, 60.0]
    assert float(b.cost_per_order_delta) == 60.0 and float(b.sla_compliance_percentage_point_delta) == -60.0
    assert c.comparison_status == "insufficient_vendor_sample" and c.cost_per_order_delta is None
    assert alone.comparison_status == "insufficient_peer_vendors" and alone.peer_average_cost_per_order is None


def test_backlog_counts_orders_open_at_each_month_end(spark):
    orders = [
        _order("A", ts("2026-04-30 00:00:00")),                     # open over April's end, closed in May
        _order("B", ts("2026-05-31 12:00:00"), priority="normal"),  # half a day old at May's end
        _order("C", ts("2026-05-01 00:00:00")),                     # without events: never counted
    ]
    events = [
        {"status_event_id": f"E{i}", "work_order_id": order, "status": status, "event_at": ts(at), "event_sequence": n}
        for i, (order, status, at, n) in enumerate([
            ("A", "opened", "2026-04-30 00:00:00", 1), ("A", "closed", "2026-05-10 00:00:00", 2),
            ("B", "opened", "2026-05-31 12:00:00", 1),
        ])
    ]
    wo, ev, _ = _setup(spark, orders, events)
    monthly = spark.createDataFrame(
        [("P1", "Elm", "M", "B", d(f"2026-0{m}-01"), d(end)) for m, end in
         ((3, "2026-03-31"), (4, "2026-04-30"), (5, "2026-05-31"), (6, "2026-06-30"))],
        "property_id string, property_name string, market_id string, property_class string, "
        "month_start_date date, month_end_date date")
    got = maintenance.backlog_monthly(wo, ev, conform.dim_sla_policy(spark, AS_OF), monthly, AS_OF)
    rows = [
        (r.backlog_count, r.high_priority_backlog_count, r.breached_backlog_count, r.backlog_month_over_month_change,
         r.oldest_backlog_age_days and float(r.oldest_backlog_age_days))
        for r in got.orderBy("month_start_date").collect()
    ]
    assert rows == [
        (0, 0, 0, None, None), (1, 1, 0, 1, 0.999988), (1, 0, 0, 0, 0.499988), (1, 0, 1, 0, 30.499988),
    ]
