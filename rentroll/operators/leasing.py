"""Leasing and occupancy: daily and month-end occupancy, renewals, vacancies, expirations,
forward occupancy, delinquency ageing, the leasing worklist and its controls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..functions.dates import AsOf, active_on, month_start
from ..functions.numeric import money, pct, round_to, safe_div, zero_money
from .conform import allocation_totals

PROPERTY_ATTRS = ["property_id", "property_name", "market_id", "property_class"]


def _property_attrs(properties: DataFrame) -> DataFrame:
    return properties.select(*PROPERTY_ATTRS)


def _unit_partition() -> list[Column]:
    # Leases without a unit never meet another lease: each gets its own window partition.
    return [F.col("unit_id"), F.when(F.col("unit_id").isNull(), F.col("lease_id"))]


def _occupied_span() -> tuple[Column, Column]:
    """First and last day on which a lease occupies its unit."""
    return (
        F.greatest("lease_start_date", F.coalesce("move_in_date", "lease_start_date")),
        F.least("lease_end_date", F.coalesce("move_out_date", "lease_end_date")),
    )


def rent_roll(
    properties: DataFrame,
    units: DataFrame,
    leases: DataFrame,
    tenants: DataFrame,
    receivables: DataFrame,
    as_of: AsOf | None = None,
) -> DataFrame:
    """Every rentable unit on the reporting date with its resident, rent and account balance.

    Of several leases that occupy a unit, the one that started last counts, then the smallest
    id. Vacant units have NULL in all columns of the lease.
    """
    day = AsOf.of(as_of).as_of_col
    active = (F.col("active_from") <= day) & (F.col("active_to").isNull() | (F.col("active_to") >= day))
    offered = (
        units.filter(F.col("is_rentable") & active)
        .select("unit_id", "property_id", "unit_number", "market_rent")
        .join(properties.filter(active).select("property_id", "property_name"), "property_id")
    )
    first, last = _occupied_span()
    latest = Window.partitionBy("unit_id").orderBy(F.desc("lease_start_date"), "lease_id")
    current = (
        leases.filter(F.col("unit_id").isNotNull() & (first <= day) & (last >= day))
        .select("unit_id", "lease_id", "tenant_id", "lease_start_date", "lease_end_date", "monthly_rent")
        .withColumn("_place", F.row_number().over(latest))
        .filter(F.col("_place") == 1)
    )
    balances = receivables.groupBy("lease_id").agg(F.sum("ending_ar_balance").alias("_balance"))
    occupied = F.col("lease_id").isNotNull()
    return (
        offered.join(current, "unit_id", "left")
        .join(tenants.select("tenant_id", "tenant_name"), "tenant_id", "left")
        .join(balances, "lease_id", "left")
        .select(
            "property_id", "property_name", "unit_id", "unit_number",
            F.when(occupied, "occupied").otherwise("vacant").alias("occupancy_status"),
            "lease_id", "tenant_id", "tenant_name", "lease_start_date", "lease_end_date",
            "monthly_rent", "market_rent",
            money(F.col("market_rent") - F.col("monthly_rent")).alias("rent_gap"),
            money(F.when(occupied, F.coalesce("_balance", zero_money()))).alias("account_balance"),
        )
    )


def rent_benchmark_comparison(
    roll: DataFrame, properties: DataFrame, raw_units: DataFrame, benchmarks: DataFrame, fiscal_year: int = 2026
) -> DataFrame:
    """Rents of the occupied units of a rent roll beside the public benchmark of their market and size.

    One row per property and bedroom count; units without a count form a row of their own.
    ``benchmarks`` holds one row per market, fiscal year and bedrooms. Without a benchmark its
    columns are NULL.
    """
    offered = benchmarks.filter(F.col("fiscal_year") == fiscal_year).select(
        "market_id", "bedrooms", F.col("fmr_amount").alias("benchmark_rent"), "benchmark_label"
    )
    within = F.count_if(F.col("monthly_rent") <= F.col("benchmark_rent"))
    return (
        roll.filter("lease_id is not null").select("property_id", "unit_id", "monthly_rent")
        .join(raw_units.select("unit_id", "bedrooms"), "unit_id")
        .join(properties.select("property_id", "market_id"), "property_id")
        .join(offered, ["market_id", "bedrooms"], "left")
        .groupBy("property_id", "bedrooms", "market_id", "benchmark_rent", "benchmark_label")
        .agg(
            F.count(F.lit(1)).alias("occupied_units"),
            (F.sum("monthly_rent").cast("double") / F.count("monthly_rent")).alias("average_rent"),
            within.alias("_within"),
        )
        .select(
            "property_id", "bedrooms", "market_id", "occupied_units", "average_rent", "benchmark_rent",
            "benchmark_label", safe_div("average_rent", "benchmark_rent").alias("rent_to_benchmark"),
            F.when(F.col("benchmark_rent").isNotNull(), F.col("_within")).alias("units_within_benchmark"),
        )
    )


def resident_stays(leases: DataFrame) -> DataFrame:
    """How long each resident stayed over all renewals, and how the rent changed.

    A stay holds the leases of one tenant that renew one another, directly or through others;
    branches and loops of renewals belong to one stay. A lease without a renewal is a stay.
    """
    earlier = leases.select(F.col("lease_id").alias("renewal_of_lease_id"), "tenant_id")
    renewals = leases.select("lease_id", "renewal_of_lease_id", "tenant_id").join(
        earlier, ["renewal_of_lease_id", "tenant_id"]
    )
    stays = connected_components(renewals.select(F.col("lease_id").alias("a"), F.col("renewal_of_lease_id").alias("b")))
    terms = leases.join(stays.withColumnRenamed("node", "lease_id"), "lease_id", "left")
    return (
        terms.groupBy(F.coalesce("component", "lease_id").alias("stay_id"))
        .agg(
            F.min("tenant_id").alias("tenant_id"),
            F.count(F.lit(1)).alias("lease_count"),
            F.min("lease_start_date").alias("stay_start"),
            F.max("lease_end_date").alias("stay_end"),
            F.min(F.struct("lease_start_date", "lease_id", "monthly_rent")).alias("_first"),
            F.max(F.struct("lease_start_date", "lease_id", "monthly_rent")).alias("_last"),
        )
        .select(
            "stay_id", "tenant_id", "lease_count", "stay_start", "stay_end",
            F.col("_first.monthly_rent").alias("first_rent"), F.col("_last.monthly_rent").alias("last_rent"),
            money(F.col("_last.monthly_rent") - F.col("_first.monthly_rent")).alias("rent_change"),
        )
    )


def _history_window(properties: DataFrame, t: AsOf) -> DataFrame:
    """Properties with the days of the history window on which they are active."""
    end = t.as_of_col
    return properties.select(
        *PROPERTY_ATTRS,
        F.greatest("active_from", t.history_start_col).alias("_p_from"),
        F.least(F.coalesce("active_to", end), end).alias("_p_to"),
    ).filter(F.col("_p_from") <= F.col("_p_to"))


def rentable_spans(properties: DataFrame, units: DataFrame, t: AsOf) -> DataFrame:
    """First and last day of the history window on which each rentable unit and its property are active."""
    window = _history_window(properties, t).select("property_id", "_p_from", "_p_to")
    return (
        units.filter(F.col("is_rentable"))
        .select("unit_id", "property_id", "active_from", "active_to")
        .join(window, "property_id")
        .select(
            "unit_id",
            "property_id",
            F.greatest("active_from", "_p_from").alias("_u_from"),
            F.least(F.coalesce("active_to", "_p_to"), "_p_to").alias("_u_to"),
        )
        .filter(F.col("_u_from") <= F.col("_u_to"))
    )


def occupied_spans(unit_span: DataFrame, leases: DataFrame) -> DataFrame:
    """The parts of ``rentable_spans`` covered by leases, without overlaps within a unit.

    Each start is moved past the running maximum end of the earlier ones.
    """
    start, stop = _occupied_span()
    spans = (
        leases.select("unit_id", start.alias("_s"), stop.alias("_e"))
        .join(unit_span, "unit_id")
        .select(
            "unit_id",
            "property_id",
            F.greatest("_s", "_u_from").alias("_s"),
            F.least("_e", "_u_to").alias("_e"),
        )
        .filter(F.col("_s") <= F.col("_e"))
    )
    w = (
        Window.partitionBy("unit_id", "property_id")
        .orderBy("_s", "_e")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_prev_end", F.max("_e").over(w))
        .withColumn(
            "_s",
            F.when(
                F.col("_prev_end").isNull(), F.col("_s")
            ).otherwise(F.greatest("_s", F.date_add("_prev_end", 1))),
        )
        .filter(F.col("_s") <= F.col("_e"))
    )


def daily_occupancy(
    properties: DataFrame, units: DataFrame, leases: DataFrame, as_of: AsOf | None = None
) -> DataFrame:
    """Rentable, occupied and vacant units per property and day of the history window.

    Instead of expanding units x days x leases, every unit interval and every (merged)
    occupied interval becomes a +n at its first day and a -n the day after its last; the
    deltas are summed per property and day and accumulated along each property's calendar.
    Occupied intervals of one unit are merged first (each start moved past the running
    maximum end of the earlier ones) so a unit is counted once however many leases cover it.
    """
    t = AsOf.of(as_of)
    prop = _history_window(properties, t)
    unit_span = rentable_spans(properties, units, t)
    unit_deltas = (
        unit_span.groupBy("property_id", "_u_from", "_u_to")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "property_id",
            F.explode(
                F.array(
                    F.struct(F.col("_u_from").alias("day"), F.col("_n").alias("du")),
                    F.struct(F.date_add("_u_to", 1).alias("day"), (-F.col("_n")).alias("du")),
                )
            ).alias("_d"),
        )
        .select("property_id", F.col("_d.day").alias("day"), F.col("_d.du").alias("du"), F.lit(0).cast("long").alias("do"))
    )

    occ_deltas = occupied_spans(unit_span, leases).select(
        "property_id",
        F.explode(
            F.array(
                F.struct(F.col("_s").alias("day"), F.lit(1).cast("long").alias("do")),
                F.struct(F.date_add("_e", 1).alias("day"), F.lit(-1).cast("long").alias("do")),
            )
        ).alias("_d"),
    ).select("property_id", F.col("_d.day").alias("day"), F.lit(0).cast("long").alias("du"), F.col("_d.do").alias("do"))

    deltas = (
        unit_deltas.unionByName(occ_deltas)
        .groupBy("property_id", "day")
        .agg(F.sum("du").alias("du"), F.sum("do").alias("do"))
    )
    grid = prop.select(
        *PROPERTY_ATTRS, F.explode(F.sequence("_p_from", "_p_to")).alias("day")
    )
    run = Window.partitionBy("property_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = grid.join(deltas, ["property_id", "day"], "left").select(
        *PROPERTY_ATTRS,
        F.col("day").alias("occupancy_date"),
        F.sum(F.coalesce("du", F.lit(0))).over(run).cast("long").alias("active_rentable_units"),
        F.sum(F.coalesce("do", F.lit(0))).over(run).cast("long").alias("occupied_units"),
    )
    return counted.filter(F.col("active_rentable_units") > 0).select(
        *PROPERTY_ATTRS,
        "occupancy_date",
        "active_rentable_units",
        "occupied_units",
        (F.col("active_rentable_units") - F.col("occupied_units")).alias("vacant_units"),
        pct("occupied_units", "active_rentable_units").alias("physical_occupancy_pct"),
        t.as_of_col.alias("analytics_as_of_date"),
    )


def monthly_occupancy(daily: DataFrame) -> DataFrame:
    """The daily series on each month's last day (not an average)."""
    return daily.filter(F.col("occupancy_date") == F.last_day("occupancy_date")).select(
        *PROPERTY_ATTRS,
        F.col("occupancy_date").alias("month_end_date"),
        "active_rentable_units",
        "occupied_units",
        "vacant_units",
        "physical_occupancy_pct",
        "analytics_as_of_date",
    )


def _earliest_successor(leases: DataFrame, signed_by: Column | None = None) -> DataFrame:
    """Per predecessor lease id: the successor starting first (ties: smallest id)."""
    succ = leases.filter(F.col("renewal_of_lease_id").isNotNull())
    if signed_by is not None:
        succ = succ.filter(F.col("signed_date") <= signed_by)
    best = F.min(F.struct("lease_start_date", "lease_id", "tenant_id"))
    return succ.groupBy(F.col("renewal_of_lease_id").alias("lease_id")).agg(
        best.alias("_succ"), F.min("signed_date").alias("successor_signed_date")
    ).select(
        "lease_id",
        F.col("_succ.lease_id").alias("successor_lease_id"),
        F.col("_succ.lease_start_date").alias("successor_start_date"),
        F.col("_succ.tenant_id").alias("successor_tenant_id"),
        "successor_signed_date",
    )


def renewal_turnover(leases: DataFrame, properties: DataFrame, as_of: AsOf | None = None) -> DataFrame:
    """Completed expirations classified by the lease that points back at them."""
    t = AsOf.of(as_of)
    ended = leases.filter(
        (F.col("lease_end_date") <= t.as_of_col)
        & F.col("lease_outcome").isin("renewed", "turned_over")
    )
    succ = _earliest_successor(leases).drop("successor_signed_date")
    has = F.col("successor_lease_id").isNotNull()
    same_tenant = F.col("successor_tenant_id") == F.col("tenant_id")
    return (
        ended.join(_property_attrs(properties), "property_id")
        .join(succ, "lease_id", "left")
        .select(
            "lease_id", *PROPERTY_ATTRS[1:], "unit_id", "tenant_id", "lease_end_date",
            month_start(F.col("lease_end_date")).alias("expiration_month"), "monthly_rent",
            "lease_outcome", "successor_lease_id", "successor_start_date", "successor_tenant_id",
            has.alias("has_explicit_successor"),
            F.coalesce((F.col("lease_outcome") == "renewed") & has & same_tenant, F.lit(False)).alias(
                "is_renewal"
            ),
            F.coalesce(
                (F.col("lease_outcome") == "turned_over") & has & ~same_tenant, F.lit(False)
            ).alias("is_turnover"),
            t.as_of_col.alias("analytics_as_of_date"),
            "property_id",
        )
        .select(
            "lease_id", "property_id", "property_name", "market_id", "property_class", "unit_id",
            "tenant_id", "lease_end_date", "expiration_month", "monthly_rent", "lease_outcome",
            "successor_lease_id", "successor_start_date", "successor_tenant_id",
            "has_explicit_successor", "is_renewal", "is_turnover", "analytics_as_of_date",
        )
    )


def vacancy_episodes(leases: DataFrame, properties: DataFrame, as_of: AsOf | None = None) -> DataFrame:
    """Closed gaps between a turned-over lease and the next lease of the unit."""
    t = AsOf.of(as_of)
    w = Window.partitionBy(*_unit_partition()).orderBy("lease_start_date", "lease_id")
    with_next = leases.select(
        "lease_id", "property_id", "unit_id", "lease_end_date", "lease_outcome",
        F.lead("lease_id").over(w).alias("next_lease_id"),
        F.lead("lease_start_date").over(w).alias("_next_start"),
    )
    gaps = with_next.filter(
        (F.col("lease_outcome") == "turned_over")
        & (F.col("lease_end_date") < F.col("_next_start"))
        & (F.col("_next_start") <= t.as_of_col)
    )
    return gaps.join(_property_attrs(properties), "property_id").select(
        F.concat_ws(":", "lease_id", "next_lease_id").alias("vacancy_episode_id"),
        *PROPERTY_ATTRS,
        "unit_id",
        F.col("lease_id").alias("prior_lease_id"),
        "next_lease_id",
        F.date_add("lease_end_date", 1).alias("vacancy_start_date"),
        F.date_sub("_next_start", 1).alias("vacancy_end_date"),
        F.datediff("_next_start", F.date_add("lease_end_date", 1)).cast("int").alias("vacancy_days"),
        t.as_of_col.alias("analytics_as_of_date"),
    )


def vacancy_duration_curve(
    episodes: DataFrame, leases: DataFrame, properties: DataFrame, units: DataFrame, as_of: AsOf | None = None
) -> DataFrame:
    """Share of units still vacant after so many days, per market and class (product-limit estimator).

    Takes ``vacancy_episodes``. Units that are still empty on the reporting date count as at risk for as long as
    they have been empty so far; leaving them out would make vacancies look shorter than they are. Vacancies are
    counted per duration first, so the running products go over days and not over vacancies.
    """
    t = AsOf.of(as_of)
    day, group = t.as_of_col, ["market_id", "property_class"]
    order = Window.partitionBy(*_unit_partition()).orderBy("lease_start_date", "lease_id")
    ended = (
        leases.withColumn("_next_start", F.lead("lease_start_date").over(order))
        .filter((F.col("lease_end_date") < day) & (F.col("lease_outcome") != "renewed"))
        .filter(F.col("_next_start").isNull() | (F.col("_next_start") > day))
        .select("property_id", "unit_id", F.datediff(day, "lease_end_date").alias("vacancy_days"))
    )
    active = active_on("active_from", "active_to", day)
    still_open = (
        ended.join(properties.filter(active).select("property_id", *group), "property_id")
        .join(units.filter(active & F.col("is_rentable")).select("unit_id"), "unit_id")
    )
    finished = episodes.select(*group, "vacancy_days", F.lit(1).alias("_relet"))
    counts = (
        finished.unionByName(still_open.select(*group, "vacancy_days", F.lit(0).alias("_relet")))
        .groupBy(*group, "vacancy_days")
        .agg(F.sum("_relet").alias("relet_count"), F.count(F.lit(1)).alias("_vacancies"))
    )
    shorter = Window.partitionBy(*group).orderBy("vacancy_days").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.partitionBy(*group).orderBy(F.desc("vacancy_days")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.withColumn("at_risk_count", F.sum("_vacancies").over(longer))
        .filter(F.col("relet_count") > 0)
        .select(
            *group, "vacancy_days", "relet_count", "at_risk_count",
            F.product(1 - F.col("relet_count") / F.col("at_risk_count")).over(shorter).alias("still_vacant_share"),
        )
    )


def potential_rent_to_cash(
    properties: DataFrame, units: DataFrame, leases: DataFrame, collections: DataFrame, as_of: AsOf | None = None
) -> DataFrame:
    """From potential rent at market rates to cash, per property and month.

    Takes ``collections_monthly``. Units count as in ``daily_occupancy``. A unit's rentable and occupied days are
    cut at month ends and multiplied with its market rent, so no day is expanded.
    """
    t = AsOf.of(as_of)
    month = ["property_id", "month_start_date"]
    spans = rentable_spans(properties, units, t)
    occupied = occupied_spans(spans, leases)

    def rent_days(spans: DataFrame, first: str, last: str, name: str) -> DataFrame:
        months = F.explode(F.sequence(month_start(F.col(first)), month_start(F.col(last)), F.expr("interval 1 month")))
        cut = spans.select("unit_id", "property_id", first, last, months.alias("month_start_date"))
        days = F.datediff(F.least(last, F.last_day("month_start_date")), F.greatest(first, "month_start_date")) + 1
        rents = units.select("unit_id", "market_rent")
        return cut.join(rents, "unit_id").groupBy(*month).agg(F.sum(F.col("market_rent") * days).alias(name))

    days_in_month = F.dayofmonth(F.last_day("month_start_date"))

    def per_month(amount: Column) -> Column:
        return money(F.round(amount.cast("decimal(28,6)") / days_in_month, 2))

    potential = rent_days(spans, "_u_from", "_u_to", "_potential")
    taken = rent_days(occupied, "_s", "_e", "_taken")
    z = zero_money()
    cash = collections.select(
        "property_id", F.col("performance_month").alias("month_start_date"), "charges_net_of_credits",
        "approved_credit_amount", "allocated_payment_amount", "outstanding_charge_balance",
    )
    found = (
        potential.join(taken, month, "left").join(cash, month, "left").join(_property_attrs(properties), "property_id")
        .select(
            *PROPERTY_ATTRS, "month_start_date",
            per_month(F.col("_potential")).alias("potential_rent"),
            per_month(F.col("_potential") - F.coalesce("_taken", F.lit(0))).alias("vacancy_loss"),
            money(F.coalesce(F.col("charges_net_of_credits") + F.col("approved_credit_amount"), z)).alias("billed_amount"),
            F.coalesce("approved_credit_amount", z).alias("credit_amount"),
            F.coalesce("outstanding_charge_balance", z).alias("unpaid_amount"),
            F.coalesce("allocated_payment_amount", z).alias("collected_amount"),
        )
    )
    gap = money(F.col("potential_rent") - F.col("vacancy_loss") - F.col("billed_amount"))
    return found.select(
        *PROPERTY_ATTRS, "month_start_date", "potential_rent", "vacancy_loss", gap.alias("rent_gap"),
        "billed_amount", "credit_amount", "unpaid_amount", "collected_amount",
    )


def expiration_exposure(
    leases: DataFrame,
    units: DataFrame,
    properties: DataFrame,
    tenants: DataFrame,
    as_of: AsOf | None = None,
) -> DataFrame:
    """Leases expiring within a year of the date and the rent at risk without a signed
    successor (only successors signed by the date count)."""
    t = AsOf.of(as_of)
    expiring = leases.filter(
        (F.col("lease_start_date") <= t.as_of_col)
        & (t.as_of_col < F.col("lease_end_date"))
        & (F.col("lease_end_date") <= t.forecast_end_col)
    )
    succ = _earliest_successor(leases, signed_by=t.as_of_col)
    has = F.col("successor_lease_id").isNotNull()
    status = (
        F.when(~has, "unmitigated")
        .when(F.col("successor_tenant_id") == F.col("tenant_id"), "signed_renewal")
        .otherwise("signed_replacement")
    )
    return (
        expiring.join(_property_attrs(properties), "property_id")
        .join(units.select("unit_id", "unit_number"), "unit_id")
        .join(tenants.select("tenant_id", "tenant_name"), "tenant_id")
        .join(succ, "lease_id", "left")
        .select(
            "lease_id", *PROPERTY_ATTRS, "unit_id", "unit_number", "tenant_id", "tenant_name",
            F.col("lease_end_date").alias("expiration_date"),
            month_start(F.col("lease_end_date")).alias("expiration_month"),
            F.datediff("lease_end_date", t.as_of_col).cast("int").alias("days_to_expiration"),
            F.col("monthly_rent").alias("contractual_monthly_rent"),
            status.alias("mitigation_status"),
            "successor_lease_id", "successor_start_date", "successor_signed_date",
            has.alias("is_mitigated"),
            F.when(has, zero_money()).otherwise(F.col("monthly_rent")).alias(
                "unmitigated_rent_exposure"
            ),
            t.as_of_col.alias("analytics_as_of_date"),
        )
    )


def forecast_month_ends(t: AsOf) -> list[dt.date]:
    """Month ends after the reporting date up to the forecast end."""
    out, m = [], t.as_of_month
    while True:
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        end = nxt - dt.timedelta(days=1)
        if end > t.forecast_end:
            return out
        if end > t.as_of:
            out.append(end)
        m = nxt


# Fallbacks when neither the property nor its market-and-class peers have history.
DEFAULT_RENEWAL_RATE = 0.75
DEFAULT_VACANCY_DAYS = 30.0
SCENARIO_METHOD = (
    "Units under a signed lease, plus the part of the open expirations that renews or is let again "
    "by then at the property's past pace."
)


def occupancy_scenario(
    units: DataFrame,
    properties: DataFrame,
    leases: DataFrame,
    renewals: DataFrame,
    vacancies: DataFrame,
    exposure: DataFrame,
    as_of: AsOf | None = None,
    default_renewal_rate: float = DEFAULT_RENEWAL_RATE,
    default_vacancy_days: float = DEFAULT_VACANCY_DAYS,
) -> DataFrame:
    """Forward month-end occupancy: committed units from leases signed by the date plus an
    expected share of each unresolved expiration that grows with time since it expired.

    The horizon is at most twelve month ends, so every interval is expanded into the month
    ends it covers (a bounded generator) and all joins are equi-joins on
    (property, month end).
    """
    t = AsOf.of(as_of)
    ends = F.array(*[F.lit(e) for e in forecast_month_ends(t)])
    e = F.col("forecast_month_end")

    grid = properties.select(*PROPERTY_ATTRS, "active_from", "active_to", F.explode(ends).alias("forecast_month_end")).filter(
        (F.col("active_from") <= e) & (F.col("active_to").isNull() | (e <= F.col("active_to")))
    ).select(*PROPERTY_ATTRS, "forecast_month_end")
    unit_counts = (
        units.filter(F.col("is_rentable"))
        .groupBy("property_id", "active_from", "active_to")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("*", F.explode(ends).alias("forecast_month_end"))
        .filter((F.col("active_from") <= e) & (F.col("active_to").isNull() | (e <= F.col("active_to"))))
        .groupBy("property_id", "forecast_month_end")
        .agg(F.sum("_n").alias("active_rentable_units"))
        .filter(F.col("active_rentable_units") > 0)
    )
    # Only leases running past the date can cover a forward month end.
    committed = (
        leases.filter(
            (F.col("signed_date") <= t.as_of_col)
            & (F.col("lease_end_date") > t.as_of_col)
            & (F.col("lease_start_date") <= t.forecast_end_col)
        )
        .select("property_id", "unit_id", "lease_start_date", "lease_end_date", F.explode(ends).alias("forecast_month_end"))
        .filter((F.col("lease_start_date") <= e) & (e <= F.col("lease_end_date")))
        .groupBy("property_id", "forecast_month_end")
        .agg(F.countDistinct("unit_id").alias("committed_occupied_units"))
    )
    renewal_flag = F.when(F.col("is_renewal"), 1.0).otherwise(0.0)
    prop_rate = renewals.groupBy("property_id").agg(F.avg(renewal_flag).alias("_r_prop"))
    peer_rate = renewals.groupBy("market_id", "property_class").agg(F.avg(renewal_flag).alias("_r_peer"))
    prop_vac = vacancies.groupBy("property_id").agg(F.avg(F.col("vacancy_days").cast("double")).alias("_v_prop"))
    peer_vac = vacancies.groupBy("market_id", "property_class").agg(
        F.avg(F.col("vacancy_days").cast("double")).alias("_v_peer")
    )
    behaviour = (
        grid.select(*PROPERTY_ATTRS).distinct()
        .join(prop_rate, "property_id", "left")
        .join(peer_rate, ["market_id", "property_class"], "left")
        .join(prop_vac, "property_id", "left")
        .join(peer_vac, ["market_id", "property_class"], "left")
        .select(
            "property_id",
            F.coalesce("_r_prop", "_r_peer", F.lit(default_renewal_rate)).alias("_r"),
            F.coalesce("_v_prop", "_v_peer", F.lit(default_vacancy_days)).alias("_v"),
        )
    )
    # Unresolved expirations grouped by property and date, then spread over later month ends.
    unresolved = (
        exposure.filter(~F.col("is_mitigated"))
        .groupBy("property_id", "expiration_date")
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .select("*", F.explode(ends).alias("forecast_month_end"))
        .filter(F.col("expiration_date") < e)
        .join(behaviour, "property_id")
    )
    r, v = F.col("_r"), F.col("_v")
    share = r + (F.lit(1.0) - r) * F.least(
        F.lit(1.0),
        F.greatest(
            F.lit(0.0),
            F.when(v != 0, F.datediff(e, F.col("expiration_date")).cast("double") / v),
        ),
    )
    adjustments = unresolved.groupBy("property_id", "forecast_month_end").agg(
        F.sum("_cnt").alias("_unresolved"), F.sum(F.col("_cnt") * share).alias("_expected")
    )
    keys = ["property_id", "forecast_month_end"]
    joined = (
        grid.join(unit_counts, keys)
        .join(committed, keys, "left")
        .join(adjustments, keys, "left")
    )
    active = F.col("active_rentable_units")
    comm = F.coalesce("committed_occupied_units", F.lit(0))
    expected = F.coalesce("_expected", F.lit(0.0))
    return joined.select(
        *PROPERTY_ATTRS,
        "forecast_month_end",
        active.cast("int").alias("active_rentable_units"),
        comm.cast("int").alias("committed_occupied_units"),
        pct(comm, active).alias("committed_occupancy_pct"),
        F.coalesce("_unresolved", F.lit(0)).cast("int").alias("unresolved_expired_units"),
        round_to(expected, 2).alias("expected_occupied_from_unresolved"),
        F.least(active.cast("decimal(18,2)"), round_to(comm + expected, 2)).alias(
            "base_scenario_occupied_units"
        ),
        pct(F.least(active.cast("double"), comm + expected), active).alias(
            "base_scenario_occupancy_pct"
        ),
        F.lit(SCENARIO_METHOD).alias("base_scenario_method"),
        t.as_of_col.alias("analytics_as_of_date"),
    )


def aging_bucket(days: Column) -> Column:
    """Ageing bucket of a days-past-due value: current, 1-30, 31-60, 61-90 or 90+."""
    return (
        F.when(days <= 0, "current")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("90+")
    )


def delinquency_aging(
    charges: DataFrame,
    allocations: DataFrame,
    units: DataFrame,
    properties: DataFrame,
    tenants: DataFrame,
    as_of: AsOf | None = None,
) -> DataFrame:
    """Rent charges due by the date whose net amount exceeds the allocations dated by it.

    Posting time and write-offs are not considered here (receivables do consider them).
    """
    t = AsOf.of(as_of)
    rent = charges.filter((F.col("charge_type") == "rent") & (F.col("due_date") <= t.as_of_col))
    totals = allocation_totals(allocations, t).select(
        "charge_id", F.col("allocated_amount").alias("_alloc")
    )
    allocated = money(F.coalesce("_alloc", zero_money()))
    unpaid = (
        rent.join(totals, "charge_id", "left")
        .withColumn("allocated_payment_amount", allocated)
        .filter(F.col("net_charge_amount") > F.col("allocated_payment_amount"))
    )
    days = F.datediff(t.as_of_col, "due_date")
    return (
        unpaid.join(_property_attrs(properties), "property_id")
        .join(units.select("unit_id", "unit_number"), "unit_id")
        .join(tenants.select("tenant_id", "tenant_name"), "tenant_id")
        .select(
            "charge_id", *PROPERTY_ATTRS, "unit_id", "unit_number", "lease_id", "tenant_id",
            "tenant_name", "due_date", "net_charge_amount", "allocated_payment_amount",
            money(F.col("net_charge_amount") - F.col("allocated_payment_amount")).alias(
                "outstanding_balance"
            ),
            days.cast("int").alias("days_past_due"),
            aging_bucket(days).alias("aging_bucket"),
            t.as_of_col.alias("analytics_as_of_date"),
        )
    )


def delinquency_migration(
    charges: DataFrame,
    allocations: DataFrame,
    units: DataFrame,
    properties: DataFrame,
    tenants: DataFrame,
    as_of: AsOf | None = None,
    first_month_end: dt.date = dt.date(2023, 7, 31),
) -> DataFrame:
    """How tenants move between ageing buckets from one month end to the next, with their balances.

    Moves are counted from ``first_month_end`` on. The state at each month end is that of ``delinquency_aging`` on that day. A charge's unpaid
    balance changes only in months with allocations, so it is worked out once per such month and
    spread over the month ends it holds for, instead of ageing all charges anew each month.
    """
    t = AsOf.of(as_of)
    first = F.lit(first_month_end)
    final = F.when(F.last_day(t.as_of_col) == t.as_of_col, t.as_of_col).otherwise(
        F.last_day(F.add_months(t.as_of_col, -1))
    )
    rent = (
        charges.filter((F.col("charge_type") == "rent") & (F.last_day("due_date") <= final))
        .join(properties.select("property_id"), "property_id")
        .join(units.select("unit_id"), "unit_id")
        .join(tenants.select("tenant_id"), "tenant_id")
        .select("charge_id", "tenant_id", "due_date", "net_charge_amount")
    )
    changes = (
        allocations.select("charge_id", F.last_day("allocation_date").alias("since"), F.col("allocated_amount").alias("paid"))
        .filter(F.col("since") <= final)
        .unionAll(rent.select("charge_id", F.last_day("due_date"), zero_money()))
        .groupBy("charge_id", "since").agg(F.sum("paid").alias("paid"))
    )
    by_month = Window.partitionBy("charge_id").orderBy("since")
    spans = changes.select(
        "charge_id", "since", F.sum("paid").over(by_month).alias("paid"),
        F.coalesce(F.last_day(F.add_months(F.lead("since").over(by_month), -1)), final).alias("until"),
    )
    start = F.greatest("since", F.last_day("due_date"), first)
    unpaid = (
        rent.join(spans, "charge_id")
        .filter((F.col("net_charge_amount") > F.col("paid")) & (start <= F.col("until")))
        # All that follows is per tenant: rows meet here once, before they are spread over months.
        .repartition("tenant_id")
        .withColumn("month_start", F.explode(F.sequence(month_start(start), month_start(F.col("until")), F.expr("interval 1 month"))))
    )
    month_end = F.last_day("month_start")
    states = (
        unpaid.groupBy("tenant_id", month_end.alias("month_end"))
        .agg(F.min("due_date").alias("_oldest"), money(F.sum(F.col("net_charge_amount") - F.col("paid"))).alias("balance"))
        .withColumn("bucket", aging_bucket(F.datediff("month_end", "_oldest")))
    )
    # Each state closes its own month and opens the next.
    closes = F.struct(
        "month_end", F.lit(None).cast("string").alias("opened"), zero_money().alias("opening"),
        F.col("bucket").alias("closed"), F.col("balance").alias("closing"),
    )
    opens = F.struct(
        F.last_day(F.add_months("month_end", 1)).alias("month_end"), F.col("bucket").alias("opened"),
        F.col("balance").alias("opening"), F.lit(None).cast("string").alias("closed"), zero_money().alias("closing"),
    )
    moves = (
        states.select("tenant_id", F.inline(F.array(closes, opens)))
        .filter((F.col("month_end") > first) & (F.col("month_end") <= final))
        .groupBy("tenant_id", "month_end")
        .agg(
            F.coalesce(F.max("opened"), F.lit("none")).alias("from_bucket"),
            F.coalesce(F.max("closed"), F.lit("none")).alias("to_bucket"),
            F.sum("opening").alias("opening"), F.sum("closing").alias("closing"),
        )
    )
    return moves.groupBy("month_end", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("tenant_count"),
        money(F.sum("opening")).alias("opening_balance"),
        money(F.sum("closing")).alias("closing_balance"),
    )


EXPIRATION_ACTION = "Ask the resident whether they will stay; if not, advertise the unit."
DELINQUENCY_ACTION = "Check the account and agree with the tenant on how the arrears are paid."


def leasing_action_queue(
    exposure: DataFrame, aging: DataFrame, as_of: AsOf | None = None
) -> DataFrame:
    """Scored worklist: unmitigated expirations and delinquent tenant balances."""
    t = AsOf.of(as_of)
    d = F.col("days_to_expiration")
    rent = F.col("contractual_monthly_rent")
    expirations = exposure.filter(F.col("mitigation_status") == "unmitigated").select(
        F.concat(F.lit("expiration:"), "lease_id").alias("action_id"),
        F.lit("lease_expiration").alias("action_type"),
        "property_id", "property_name", "unit_id", "unit_number", "lease_id", "tenant_id",
        "tenant_name",
        F.col("expiration_date").alias("action_date"),
        rent.alias("financial_exposure"),
        d.alias("age_or_days_to_event"),
        money(rent + F.lit(5) * F.greatest(F.lit(0), F.lit(365) - d)).alias("priority_score"),
        F.when((d <= 90) | (rent >= 2500), "high").when(d <= 180, "medium").otherwise("standard").alias(
            "priority_tier"
        ),
        F.concat(
            F.lit("No lease follows the one that ends on "),
            F.date_format("expiration_date", "yyyy-MM-dd"),
            F.lit("; it pays "),
            F.format_number(rent, 2),
            F.lit(" a month."),
        ).alias("evidence"),
        F.lit(EXPIRATION_ACTION).alias("recommended_action"),
        t.as_of_col.alias("analytics_as_of_date"),
    )
    debts = aging.groupBy(
        "property_id", "unit_id", "lease_id", "tenant_id"
    ).agg(
        F.first("property_name").alias("property_name"),
        F.first("unit_number").alias("unit_number"),
        F.first("tenant_name").alias("tenant_name"),
        F.min("due_date").alias("action_date"),
        money(F.sum("outstanding_balance")).alias("financial_exposure"),
        F.max("days_past_due").alias("age_or_days_to_event"),
        F.array_join(F.array_sort(F.collect_set("aging_bucket")), ", ").alias("_buckets"),
    )
    a = F.col("age_or_days_to_event")
    bal = F.col("financial_exposure")
    delinquencies = debts.select(
        F.concat(F.lit("delinquency:"), "tenant_id", F.lit(":"), "lease_id").alias("action_id"),
        F.lit("tenant_delinquency").alias("action_type"),
        "property_id", "property_name", "unit_id", "unit_number", "lease_id", "tenant_id",
        "tenant_name", "action_date", "financial_exposure", "age_or_days_to_event",
        money(bal + F.lit(10) * a).alias("priority_score"),
        F.when((a > 90) | (bal >= 3000), "high").when((a > 30) | (bal >= 1500), "medium").otherwise(
            "standard"
        ).alias("priority_tier"),
        F.concat(
            F.lit("Owes "),
            F.format_number(bal, 2),
            F.lit(" in rent, the first of it for "),
            a.cast("string"),
            F.lit(" days (age groups: "),
            F.col("_buckets"),
            F.lit(")."),
        ).alias("evidence"),
        F.lit(DELINQUENCY_ACTION).alias("recommended_action"),
        t.as_of_col.alias("analytics_as_of_date"),
    )
    return expirations.unionByName(delinquencies)


LEASING_CONTROL_LABELS = {
    "ar_reconciliation": "Tenant balances add up",
    "source_freshness": "Leases are from the reporting date",
}


def leasing_controls(receivables: DataFrame, leases: DataFrame, as_of: AsOf | None = None) -> DataFrame:
    """Receivables reconcile, and the lease feed was loaded on the reporting date."""
    t = AsOf.of(as_of)
    ar = receivables.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("reconciliation_status") == "unreconciled").alias("_bad"),
    ).select(
        F.lit("ar_reconciliation").alias("check_id"),
        F.lit(LEASING_CONTROL_LABELS["ar_reconciliation"]).alias("check_label"),
        F.when(F.col("_bad") == 0, "pass").otherwise("fail").alias("check_status"),
        F.col("_n").cast("int").alias("check_value"),
        F.concat(
            F.col("_n").cast("string"), F.lit(" accounts, of which "),
            F.col("_bad").cast("string"), F.lit(" do not add up."),
        ).alias("detail"),
        t.as_of_col.alias("analytics_as_of_date"),
    )
    fresh = leases.agg(F.max("source_loaded_at").alias("_loaded")).select(
        F.lit("source_freshness").alias("check_id"),
        F.lit(LEASING_CONTROL_LABELS["source_freshness"]).alias("check_label"),
        F.when(F.to_date("_loaded") == t.as_of_col, "pass").otherwise("warning").alias("check_status"),
        F.lit(1).alias("check_value"),
        F.concat_ws("", F.lit("The newest lease row came in at "), F.col("_loaded").cast("string"), F.lit(".")).alias(
            "detail"
        ),
        t.as_of_col.alias("analytics_as_of_date"),
    )
    return ar.unionByName(fresh)
