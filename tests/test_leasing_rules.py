"""Lease cleaning and occupancy against direct Python computations on small made-up leases."""

import datetime as dt
import random
from decimal import Decimal

from rentroll.functions.dates import AsOf
from rentroll.operators import clean, conform, leasing
from support import d, raw

AS_OF = AsOf(dt.date(2026, 6, 30))


def _lease(lid, unit, start, end, **kw):
    row = {
        "lease_id": lid, "property_id": "P1", "unit_id": unit, "tenant_id": "T-" + lid,
        "lease_start_date": start, "lease_end_date": end, "monthly_rent": Decimal("1000.00"),
        "outcome": " Renewed ", "signed_date": start,
    }
    row.update(kw)
    return row


def _kept_by_rule(leases):
    """Direct statement of the overlap rule over every ordered pair."""
    valid = [l for l in leases if l["lease_end_date"] >= l["lease_start_date"]]
    kept = []
    for l in valid:
        dropped = any(
            o["unit_id"] is not None
            and o["unit_id"] == l["unit_id"]
            and (o["lease_start_date"], o["lease_id"]) < (l["lease_start_date"], l["lease_id"])
            and o["lease_start_date"] < l["lease_end_date"]
            and o["lease_end_date"] > l["lease_start_date"]
            for o in valid
        )
        if not dropped:
            kept.append(l["lease_id"])
    return sorted(kept)


def test_overlap_chain_keeps_only_the_first(spark):
    rows = [
        _lease("A", "U1", d("2025-01-01"), d("2025-01-31")),
        _lease("B", "U1", d("2025-01-15"), d("2025-02-15")),
        _lease("C", "U1", d("2025-02-10"), d("2025-03-10")),
        _lease("D", "U1", d("2025-03-10"), d("2025-04-10")),  # starts on C's last day
        _lease("E", "U1", d("2025-05-01"), d("2025-05-01")),  # one day
        _lease("F", "U1", d("2025-05-01"), d("2025-05-31")),
        _lease("G", "U1", d("2025-05-15"), d("2025-05-15")),  # one day inside F
        _lease("H", None, d("2025-01-01"), d("2025-12-31")),
        _lease("I", "U1", d("2025-06-10"), d("2025-06-01")),  # ends before it starts
    ]
    out = clean.clean_leases(raw(spark, "leases", rows))
    kept = sorted(r.lease_id for r in out.collect())
    assert kept == ["A", "D", "E", "F", "H"]
    assert kept == _kept_by_rule(rows)
    assert {r.lease_outcome for r in out.collect()} == {"renewed"}


def test_overlap_rule_matches_pairwise_statement_on_random_units(spark):
    rng = random.Random(7)
    rows = []
    for case in range(150):
        for k in range(rng.randint(1, 6)):
            start = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
            end = start + dt.timedelta(days=rng.randint(-2, 25))
            rows.append(_lease(f"L{case:03d}-{k}", f"U{case:03d}", start, end))
    out = clean.clean_leases(raw(spark, "leases", rows))
    assert sorted(r.lease_id for r in out.collect()) == _kept_by_rule(rows)


def _occupancy_by_day(props, units, leases, t):
    """Day-by-day count, the direct form of the daily occupancy rule."""
    out = {}
    day = t.history_start
    while day <= t.as_of:
        for p in props:
            if not (p["active_from"] <= day and (p["active_to"] is None or day <= p["active_to"])):
                continue
            active = [
                u for u in units
                if u["property_id"] == p["property_id"] and u["is_rentable"]
                and u["active_from"] <= day and (u["active_to"] is None or day <= u["active_to"])
            ]
            if not active:
                continue
            occupied = 0
            for u in active:
                for l in leases:
                    if l["unit_id"] != u["unit_id"]:
                        continue
                    s = max(l["lease_start_date"], l.get("move_in_date") or l["lease_start_date"])
                    e = min(l["lease_end_date"], l.get("move_out_date") or l["lease_end_date"])
                    if s <= day <= e:
                        occupied += 1
                        break
            out[(p["property_id"], day)] = (len(active), occupied)
        day += dt.timedelta(days=1)
    return out


def test_daily_occupancy_matches_day_by_day_count(spark):
    rng = random.Random(11)
    t = AsOf(dt.date(2023, 9, 30))
    props, units, leases = [], [], []
    for p in range(6):
        pid = f"P{p}"
        start = t.history_start + dt.timedelta(days=rng.randint(-20, 20))
        end = None if rng.random() < 0.6 else start + dt.timedelta(days=rng.randint(10, 80))
        props.append({"property_id": pid, "property_name": pid, "market_id": "M", "property_class": "A",
                      "unit_count": 3, "active_from": start, "active_to": end})
        for u in range(rng.randint(1, 4)):
            uid = f"{pid}-U{u}"
            ufrom = t.history_start + dt.timedelta(days=rng.randint(-30, 40))
            uto = None if rng.random() < 0.7 else ufrom + dt.timedelta(days=rng.randint(0, 60))
            units.append({"unit_id": uid, "property_id": pid, "unit_number": str(u), "market_rent": Decimal("900.00"),
                          "is_rentable": rng.random() < 0.9, "active_from": ufrom, "active_to": uto})
            for k in range(rng.randint(0, 4)):
                ls = t.history_start + dt.timedelta(days=rng.randint(-40, 80))
                le = ls + dt.timedelta(days=rng.randint(0, 50))
                mi = ls + dt.timedelta(days=rng.randint(-3, 10)) if rng.random() < 0.5 else None
                mo = le - dt.timedelta(days=rng.randint(-3, 10)) if rng.random() < 0.5 else None
                if mi and mo and mo < mi:
                    mo = None
                leases.append(_lease(f"{uid}-L{k}", uid, ls, le, move_in_date=mi, move_out_date=mo))
    cprops = clean.clean_properties(raw(spark, "rental_properties", props))
    cunits = conform.dim_units(clean.clean_units(raw(spark, "rental_units", units)), cprops)
    # Overlapping leases are fine here: the rule counts a unit once however many cover it.
    lease_df = raw(spark, "leases", leases).withColumnRenamed("outcome", "lease_outcome")
    got = {
        (r.property_id, r.occupancy_date): (r.active_rentable_units, r.occupied_units)
        for r in leasing.daily_occupancy(cprops, cunits, lease_df, t).collect()
    }
    assert got == _occupancy_by_day(props, units, leases, t)


def test_vacancy_and_renewal_classification(spark):
    rows = [
        _lease("A", "U1", d("2025-01-01"), d("2025-06-30"), outcome="turned_over", tenant_id="T1"),
        _lease("B", "U1", d("2025-07-10"), d("2026-07-09"), outcome="pending", tenant_id="T2",
               renewal_of_lease_id="A"),
        _lease("C", "U2", d("2025-01-01"), d("2025-12-31"), outcome="renewed", tenant_id="T3"),
        _lease("D", "U2", d("2026-01-01"), d("2026-12-31"), outcome="pending", tenant_id="T3",
               renewal_of_lease_id="C"),
        _lease("E", "U3", d("2025-01-01"), d("2025-12-31"), outcome="renewed", tenant_id="T4"),
    ]
    props = clean.clean_properties(raw(spark, "rental_properties", [
        {"property_id": "P1", "property_name": " Oak ", "market_id": "m", "property_class": "a",
         "unit_count": 3, "active_from": d("2020-01-01")}]))
    leases = clean.clean_leases(raw(spark, "leases", rows))
    rt = {r.lease_id: (r.is_renewal, r.is_turnover, r.successor_lease_id)
          for r in leasing.renewal_turnover(leases, props, AS_OF).collect()}
    assert rt == {"A": (False, True, "B"), "C": (True, False, "D"), "E": (False, False, None)}
    ep = leasing.vacancy_episodes(leases, props, AS_OF).collect()
    assert [(r.vacancy_episode_id, r.vacancy_days, r.property_name) for r in ep] == [("A:B", 9, "Oak")]
