"""Maintenance operations: per-order service performance, monthly workload and cost,
category trends, month-end backlog, the open-order queue, repeat repairs, cost-change
decomposition and vendor comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import AsOf, end_of_day, epoch_seconds, month_start
from ..functions.numeric import largest_of, money, round_to, safe_div, zero_money
from .conform import SLA_TARGETS

PROPERTY_ATTRS = ["property_id", "property_name", "market_id", "property_class"]
URGENT = ("high", "emergency")


def history_months(t: AsOf) -> list[dt.date]:
    """First days of the months from the history start to the reporting month."""
    out, m = [], t.history_start.replace(day=1)
    if m < t.history_start:
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    while m <= t.as_of_month:
        out.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def _policy_join(orders: DataFrame, policy: DataFrame) -> DataFrame:
    """Orders with the policy row of their priority effective on the opening date.

    The policy is one row per priority and version, so it is broadcast.
    """
    pol = policy.select(
        F.col("priority").alias("_pol_priority"), "policy_version", "response_target_hours",
        "resolution_target_hours", "effective_from", "effective_to",
    )
    day = F.to_date("opened_at")
    cond = (
        (F.col("priority") == F.col("_pol_priority"))
        & (F.col("effective_from") <= day)
        & (F.col("effective_to").isNull() | (day <= F.col("effective_to")))
    )
    return orders.join(F.broadcast(pol), cond).drop("_pol_priority", "effective_from", "effective_to")


def _sla_flag(done: Column, hours: Column, hours_to_cutoff: Column, target: Column) -> Column:
    """Met once the step happened; missed when not happened and the target has passed at
    the cutoff; NULL otherwise."""
    return F.when(done.isNotNull(), hours <= target).when(hours_to_cutoff > target, F.lit(False))


def work_order_performance(
    orders: DataFrame,
    events: DataFrame,
    properties: DataFrame,
    units: DataFrame,
    vendors: DataFrame,
    policy: DataFrame,
    as_of: AsOf | None = None,
) -> DataFrame:
    """Status at the cutoff from the event log, durations and SLA outcome per order.

    The event with the highest sequence (ties: later time, then larger id) up to the cutoff
    gives the status; the order's own snapshot status is used only without events. A close
    time is valid only when that status is 'closed'.
    """
    t = AsOf.of(as_of)
    status = F.col("work_order_status")
    log = (
        events.filter(F.col("event_at") <= t.cutoff_col)
        .groupBy("work_order_id")
        .agg(
            F.max(F.struct("event_sequence", "event_at", "status_event_id", "work_order_status")).alias(
                "_last"
            ),
            F.max(F.when(status == "closed", F.col("event_at"))).alias("_closed_at"),
            F.count_if(status == "reopened").alias("_reopens"),
        )
    )
    base = (
        orders.join(log, "work_order_id", "left")
        .join(properties.select(*PROPERTY_ATTRS), "property_id")
        .join(units.select("unit_id", "unit_number"), "unit_id")
        .join(vendors.select("vendor_id", "vendor_name"), "vendor_id")
    )
    base = _policy_join(base, policy)
    latest_status = F.when(F.col("_last").isNull(), status).otherwise(F.col("_last.work_order_status"))
    staged = base.select(
        "*",
        latest_status.alias("latest_status"),
        F.col("_last.event_at").alias("latest_status_at"),
        F.when(latest_status == "closed", F.col("_closed_at")).alias("valid_closed_at"),
        F.coalesce("_reopens", F.lit(0)).cast("long").alias("reopen_count"),
    )
    opened = epoch_seconds(F.col("opened_at"))
    resp_s = epoch_seconds(F.col("first_response_at")) - opened
    close_s = epoch_seconds(F.col("valid_closed_at")) - opened
    cut_h = (epoch_seconds(t.cutoff_col) - opened) / F.lit(3600.0)
    resp_h = resp_s / F.lit(3600.0)
    close_h = close_s / F.lit(3600.0)
    is_open = F.col("latest_status") != "closed"
    return staged.select(
        "work_order_id", *PROPERTY_ATTRS, "unit_id", "unit_number", "vendor_id", "vendor_name",
        "opened_at", "first_response_at", "valid_closed_at", "latest_status", "latest_status_at",
        "priority", "category", "maintenance_type", "labor_cost", "material_cost", "vendor_cost",
        "total_cost", "reopen_count", "policy_version", "response_target_hours",
        "resolution_target_hours",
        resp_h.alias("response_hours"),
        close_h.alias("resolution_hours"),
        _sla_flag(F.col("first_response_at"), resp_h, cut_h, F.col("response_target_hours")).alias(
            "response_sla_met"
        ),
        _sla_flag(F.col("valid_closed_at"), close_h, cut_h, F.col("resolution_target_hours")).alias(
            "resolution_sla_met"
        ),
        is_open.alias("is_open_as_of_cutoff"),
        F.when(is_open, cut_h).alias("open_age_hours"),
        "source_system", "source_record_id", "source_loaded_at",
        t.as_of_col.alias("analytics_cutoff_date"),
    )


def _seconds(hours: str) -> Column:
    """Whole seconds back from an hour value that was computed as seconds / 3600."""
    return F.round(F.col(hours) * F.lit(3600.0)).cast("long")


def property_month_spine(properties: DataFrame, units: DataFrame, t: AsOf) -> DataFrame:
    """Months of the history window x properties active at month end, with the rentable
    units active at month end (possibly 0).

    Units are grouped by property and validity interval before the months are expanded.
    """
    months = F.array(*[F.lit(m) for m in history_months(t)])
    me = F.last_day("month_start_date")
    spine = (
        properties.select(*PROPERTY_ATTRS, "active_from", "active_to", F.explode(months).alias("month_start_date"))
        .filter((F.col("active_from") <= me) & (F.col("active_to").isNull() | (me <= F.col("active_to"))))
        .select(*PROPERTY_ATTRS, "month_start_date", me.alias("month_end_date"))
    )
    unit_months = (
        units.filter(F.col("is_rentable"))
        .groupBy("property_id", "active_from", "active_to")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("*", F.explode(months).alias("month_start_date"))
        .filter((F.col("active_from") <= me) & (F.col("active_to").isNull() | (me <= F.col("active_to"))))
        .groupBy("property_id", "month_start_date")
        .agg(F.sum("_n").alias("_units"))
    )
    return spine.join(unit_months, ["property_id", "month_start_date"], "left").select(
        *PROPERTY_ATTRS, "month_start_date", "month_end_date",
        F.coalesce("_units", F.lit(0)).cast("long").alias("active_rentable_units"),
    )


def maintenance_monthly(
    performance: DataFrame, units: DataFrame, properties: DataFrame, as_of: AsOf | None = None
) -> DataFrame:
    """Workload, service-level and cost measures per property and month opened,
    zero-filled over every active property-month."""
    t = AsOf.of(as_of)
    spine = property_month_spine(properties, units, t)
    prio, mtype = F.col("priority"), F.col("maintenance_type")
    activity = performance.groupBy(
        "property_id", month_start(F.col("opened_at")).alias("month_start_date")
    ).agg(
        F.count(F.lit(1)).alias("work_order_count"),
        F.count_if(prio.isin(*URGENT)).alias("high_priority_count"),
        F.count_if(mtype == "reactive").alias("reactive_count"),
        F.count_if(mtype == "preventive").alias("preventive_count"),
        F.count_if(F.col("reopen_count") > 0).alias("reopened_count"),
        F.sum(_seconds("response_hours")).alias("_resp_s"),
        F.count("response_hours").alias("_resp_n"),
        F.sum(_seconds("resolution_hours")).alias("_res_s"),
        F.count("resolution_hours").alias("_res_n"),
        F.count_if(F.col("response_sla_met")).alias("response_sla_met_count"),
        F.count("response_sla_met").alias("response_sla_eligible_count"),
        F.count_if(F.col("resolution_sla_met")).alias("resolution_sla_met_count"),
        F.count("resolution_sla_met").alias("resolution_sla_eligible_count"),
        money(F.sum("labor_cost")).alias("labor_cost"),
        money(F.sum("material_cost")).alias("material_cost"),
        money(F.sum("vendor_cost")).alias("vendor_cost"),
        money(F.sum("total_cost")).alias("total_maintenance_cost"),
    )
    j = spine.join(activity, ["property_id", "month_start_date"], "left")
    zero = F.lit(0).cast("long")
    counts = [
        "work_order_count", "high_priority_count", "reactive_count", "preventive_count",
        "reopened_count",
    ]
    sla = [
        "response_sla_met_count", "response_sla_eligible_count", "resolution_sla_met_count",
        "resolution_sla_eligible_count",
    ]
    costs = ["labor_cost", "material_cost", "vendor_cost", "total_maintenance_cost"]
    filled = j.select(
        *PROPERTY_ATTRS, "month_start_date", "month_end_date", "active_rentable_units",
        *[F.coalesce(c, zero).cast("long").alias(c) for c in counts],
        (F.col("_resp_s") / F.col("_resp_n") / F.lit(3600.0)).alias("average_response_hours"),
        (F.col("_res_s") / F.col("_res_n") / F.lit(3600.0)).alias("average_resolution_hours"),
        *[F.coalesce(c, zero).cast("long").alias(c) for c in sla],
        *[F.coalesce(c, zero_money()).alias(c) for c in costs],
    )
    hundred = F.lit(100.0)
    n, u = F.col("work_order_count"), F.col("active_rentable_units")
    return filled.select(
        "*",
        safe_div(hundred * n, u).alias("work_orders_per_100_units"),
        safe_div(hundred * F.col("reactive_count"), n).alias("reactive_work_order_pct"),
        safe_div(hundred * F.col("response_sla_met_count"), F.col("response_sla_eligible_count")).alias(
            "response_sla_compliance_pct"
        ),
        safe_div(
            hundred * F.col("resolution_sla_met_count"), F.col("resolution_sla_eligible_count")
        ).alias("resolution_sla_compliance_pct"),
        safe_div("total_maintenance_cost", n).alias("cost_per_work_order"),
        safe_div("total_maintenance_cost", u).alias("cost_per_active_unit"),
    )


def category_monthly(performance: DataFrame, monthly: DataFrame) -> DataFrame:
    """Zero-filled count and cost per property, month and category, with monthly changes.

    The category list is a scalar subquery (a sorted set of the categories present), so the
    grid is a generator over each monthly row rather than a join.
    """
    cats = performance.select(F.array_sort(F.collect_set("category"))).scalar()
    keys = ["property_id", "month_start_date", "category"]
    grid = monthly.select(
        *PROPERTY_ATTRS, "month_start_date", "month_end_date", "active_rentable_units",
        F.explode(cats).alias("category"),
    )
    activity = performance.groupBy(
        "property_id", month_start(F.col("opened_at")).alias("month_start_date"), "category"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_cost").alias("_cost"),
        F.sum(_seconds("resolution_hours")).alias("_res_s"),
        F.count("resolution_hours").alias("_res_n"),
    )
    j = grid.join(activity, keys, "left").select(
        *PROPERTY_ATTRS, "month_start_date", "month_end_date", "active_rentable_units", "category",
        F.coalesce("_n", F.lit(0)).cast("long").alias("work_order_count"),
        money(F.coalesce("_cost", zero_money())).alias("total_cost"),
        (F.col("_res_s") / F.col("_res_n") / F.lit(3600.0)).alias("average_resolution_hours"),
    )
    w = Window.partitionBy("property_id", "category").orderBy("month_start_date")
    return j.select(
        "*",
        safe_div(F.lit(100.0) * F.col("work_order_count"), F.col("active_rentable_units")).alias(
            "work_orders_per_100_units"
        ),
        (F.col("work_order_count") - F.lag("work_order_count").over(w)).alias(
            "work_order_month_over_month_change"
        ),
        money(F.col("total_cost") - F.lag("total_cost").over(w)).alias("cost_month_over_month_change"),
    )


def status_intervals(events: DataFrame) -> DataFrame:
    """Each event with the time until which it is an order's current status.

    At time s an order's status is that of its highest (sequence, time, id) event at or
    before s. So an event is current from its own time until the earliest time of any event
    ranked above it, which a running minimum over the order's events (highest first) gives,
    even when event times are out of sequence.
    """
    w = (
        Window.partitionBy("work_order_id")
        .orderBy(F.desc("event_sequence"), F.desc("event_at"), F.desc("status_event_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return events.select(
        "work_order_id", "work_order_status", "event_at",
        F.min("event_at").over(w).alias("valid_until"),
    )


def backlog_monthly(
    orders: DataFrame,
    events: DataFrame,
    policy: DataFrame,
    monthly: DataFrame,
    as_of: AsOf | None = None,
) -> DataFrame:
    """Open orders at each month end (23:59:59) per property: count, urgent, overdue, age.

    Only the month ends that fall inside a non-closed status interval are expanded, so the
    work is proportional to the backlog itself rather than orders x months.
    """
    t = AsOf.of(as_of)
    first_month = history_months(t)[0]
    eligible = _policy_join(
        orders.select("work_order_id", "property_id", "priority", "opened_at"), policy
    ).select("work_order_id", "property_id", "priority", "opened_at", "resolution_target_hours")
    open_spans = status_intervals(events).filter(F.col("work_order_status") != "closed")
    spans = open_spans.join(eligible, "work_order_id")
    start = F.greatest(F.lit(first_month), month_start(F.greatest("event_at", "opened_at")))
    stop = F.least(
        t.as_of_month_col,
        F.coalesce(month_start(F.col("valid_until")), t.as_of_month_col),
    )
    months = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")))
    snaps = spans.select(
        "property_id", "priority", "opened_at", "event_at", "valid_until",
        "resolution_target_hours", F.explode(months).alias("month_start_date"),
    ).withColumn("snapshot_at", end_of_day(F.last_day("month_start_date")))
    snap = F.col("snapshot_at")
    inside = snaps.filter(
        (F.col("event_at") <= snap)
        & (F.col("opened_at") <= snap)
        & (F.col("valid_until").isNull() | (snap < F.col("valid_until")))
    )
    age = epoch_seconds(snap) - epoch_seconds(F.col("opened_at"))
    backlog = inside.withColumn("_age", age).groupBy("property_id", "month_start_date").agg(
        F.count(F.lit(1)).alias("_count"),
        F.count_if(F.col("priority").isin(*URGENT)).alias("_urgent"),
        F.count_if(F.col("_age") / F.lit(3600.0) > F.col("resolution_target_hours")).alias("_breached"),
        F.sum("_age").alias("_age_sum"),
        F.max("_age").alias("_age_max"),
    )
    zero = F.lit(0).cast("long")
    j = monthly.select(*PROPERTY_ATTRS, "month_start_date", "month_end_date").join(
        backlog, ["property_id", "month_start_date"], "left"
    )
    filled = j.select(
        *PROPERTY_ATTRS, "month_start_date", "month_end_date",
        end_of_day(F.col("month_end_date")).alias("snapshot_at"),
        F.coalesce("_count", zero).cast("long").alias("backlog_count"),
        F.coalesce("_urgent", zero).cast("long").alias("high_priority_backlog_count"),
        F.coalesce("_breached", zero).cast("long").alias("breached_backlog_count"),
        round_to(F.col("_age_sum") / F.col("_count") / F.lit(86400.0), 6).alias(
            "average_backlog_age_days"
        ),
        round_to(F.col("_age_max") / F.lit(86400.0), 6).alias("oldest_backlog_age_days"),
    )
    w = Window.partitionBy("property_id").orderBy("month_start_date")
    return filled.withColumn(
        "backlog_month_over_month_change",
        F.col("backlog_count") - F.lag("backlog_count").over(w),
    )


OPEN_ORDER_ACTIONS = {
    "escalate": "Escalate: resolution target missed.",
    "response": "Review response: first-response target missed.",
    "monitor": "Monitor against the service targets.",
}


def operations_action_queue(performance: DataFrame) -> DataFrame:
    """Orders open at the cutoff, weighted by priority, with the next action."""
    prio = F.col("priority")
    weight = F.when(prio == "emergency", 4).when(prio == "high", 3).when(prio == "normal", 2).otherwise(1)
    action = (
        F.when(F.col("resolution_sla_met") == F.lit(False), OPEN_ORDER_ACTIONS["escalate"])
        .when(F.col("response_sla_met") == F.lit(False), OPEN_ORDER_ACTIONS["response"])
        .otherwise(OPEN_ORDER_ACTIONS["monitor"])
    )
    return performance.filter(F.col("is_open_as_of_cutoff")).select(
        "work_order_id", "property_id", "property_name", "unit_id", "unit_number", "priority",
        "category", "maintenance_type", "opened_at", "latest_status", "latest_status_at",
        "open_age_hours", (F.col("open_age_hours") / F.lit(24.0)).alias("open_age_days"),
        "response_target_hours", "resolution_target_hours", "response_sla_met",
        "resolution_sla_met", "total_cost", weight.cast("int").alias("priority_weight"),
        action.alias("recommended_action"), "policy_version", "analytics_cutoff_date",
    )


def recurring_issues(performance: DataFrame, events: DataFrame, days: int = 90) -> DataFrame:
    """Orders opened within ``days`` after a close of an earlier order on the same unit and
    category (both non-preventive).

    An as-of match instead of pairing orders: openings and close events of one unit and
    category are sorted by time in one window, and each opening takes the latest close
    strictly before it (ties: the smallest order id). An order's own closes are never before
    its opening, so the match is always another order.
    """
    reactive = performance.filter(
        (F.col("maintenance_type") != "preventive")
        & F.col("unit_id").isNotNull()
        & F.col("category").isNotNull()
    )
    b_cols = [
        "work_order_id", "property_id", "property_name", "unit_number", "priority",
        "opened_at", "valid_closed_at", "total_cost",
    ]
    opens = reactive.select(
        "unit_id", "category", F.col("opened_at").alias("_time"), F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("_a_id"), F.struct(*b_cols).alias("_b"),
    )
    closes = (
        events.filter(F.col("work_order_status") == "closed")
        .select("work_order_id", "event_at")
        .join(reactive.select("work_order_id", "unit_id", "category"), "work_order_id")
        .select(
            "unit_id", "category", F.col("event_at").alias("_time"), F.lit(1).alias("_kind"),
            F.col("work_order_id").alias("_a_id"),
            F.lit(None).cast(opens.schema["_b"].dataType).alias("_b"),
        )
    )
    w = (
        Window.partitionBy("unit_id", "category")
        .orderBy("_time", "_kind", F.desc("_a_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = F.last(
        F.when(F.col("_kind") == 1, F.struct(F.col("_time").alias("t"), F.col("_a_id").alias("id"))),
        ignorenulls=True,
    ).over(w)
    matched = (
        opens.unionByName(closes)
        .withColumn("_prior", prior)
        .filter(
            (F.col("_kind") == 0)
            & F.col("_prior").isNotNull()
            & (F.col("_prior.t") >= F.col("_time") - F.expr(f"INTERVAL {int(days)} DAYS"))
        )
    )
    out = matched.select(
        F.col("_b.work_order_id").alias("work_order_id"),
        F.col("_b.property_id").alias("property_id"),
        F.col("_b.property_name").alias("property_name"),
        "unit_id",
        F.col("_b.unit_number").alias("unit_number"),
        "category",
        F.col("_b.priority").alias("priority"),
        F.col("_b.opened_at").alias("opened_at"),
        F.col("_b.valid_closed_at").alias("valid_closed_at"),
        F.col("_b.total_cost").alias("total_cost"),
        F.col("_prior.id").alias("prior_work_order_id"),
        F.col("_prior.t").alias("prior_closed_at"),
        F.datediff(F.to_date(F.col("_b.opened_at")), F.to_date(F.col("_prior.t"))).cast("int").alias(
            "days_since_prior_close"
        ),
    )
    g = Window.partitionBy("property_id", "unit_id", "category")
    return out.select(
        "*",
        F.count(F.lit(1)).over(g).alias("recurring_event_count"),
        money(F.sum("total_cost").over(g)).alias("recurring_event_cost"),
    )


def _null_skipping_sum(terms: list[Column]) -> Column:
    present = F.filter(F.array(*terms), lambda x: x.isNotNull())
    return F.when(
        F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    )


def cost_decomposition(
    performance: DataFrame, monthly: DataFrame, priorities: list[str] | None = None
) -> DataFrame:
    """Split each property's month-over-month cost change into volume, severity-mix and
    cost-per-order effects over the policy's priorities, and name the largest."""
    prios = priorities or [p for p, _, _ in SLA_TARGETS]
    activity = (
        performance.filter(F.col("priority").isin(*prios))
        .groupBy("property_id", month_start(F.col("opened_at")).alias("month_start_date"))
        .pivot("priority", prios)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("cost"))
    )
    base = monthly.select(
        *PROPERTY_ATTRS, "month_start_date", "active_rentable_units", "work_order_count",
        "high_priority_count", "total_maintenance_cost", "cost_per_work_order",
        "cost_per_active_unit",
    ).join(activity, ["property_id", "month_start_date"], "left")
    w = Window.partitionBy("property_id").orderBy("month_start_date")
    cols = []
    for p in prios:
        n = F.coalesce(F.col(f"{p}_n"), F.lit(0)).cast("long")
        cols += [n.alias(f"_n_{p}"), safe_div(F.col(f"{p}_cost"), F.col(f"{p}_n")).alias(f"_c_{p}")]
    staged = base.select(
        *PROPERTY_ATTRS, "month_start_date", "active_rentable_units", "work_order_count",
        "high_priority_count", "total_maintenance_cost", "cost_per_work_order",
        "cost_per_active_unit", *cols,
    )
    lagged = staged.select(
        "*",
        F.lag("work_order_count").over(w).alias("prior_work_order_count"),
        F.lag("total_maintenance_cost").over(w).alias("prior_total_maintenance_cost"),
        F.lag("cost_per_work_order").over(w).alias("_C0"),
        *[F.lag(f"_n_{p}").over(w).alias(f"_n0_{p}") for p in prios],
        *[F.lag(f"_c_{p}").over(w).alias(f"_c0_{p}") for p in prios],
    )
    N, N0, C0 = F.col("work_order_count"), F.col("prior_work_order_count"), F.col("_C0")
    volume = (N - N0).cast("double") * C0
    mix_terms, unit_terms = [], []
    for p in prios:
        n, n0, c, c0 = F.col(f"_n_{p}"), F.col(f"_n0_{p}"), F.col(f"_c_{p}"), F.col(f"_c0_{p}")
        base_cost = F.coalesce(c0, C0)
        mix_terms.append((n.cast("double") - safe_div(N * F.coalesce(n0, F.lit(0)), N0)) * base_cost)
        unit_terms.append(n.cast("double") * (c - base_cost))
    mix = _null_skipping_sum(mix_terms)
    unit = _null_skipping_sum(unit_terms)
    effects = lagged.select(
        "*", volume.alias("_vol"), mix.alias("_mix"), unit.alias("_unit"),
    )
    change = F.col("total_maintenance_cost") - F.col("prior_total_maintenance_cost")
    sizes = {name: F.abs(F.col(c)) for name, c in (("volume", "_vol"), ("severity_mix", "_mix"), ("cost_per_order", "_unit"))}
    # Where no effect has a size, the first one stands for all.
    largest = F.coalesce(largest_of(sizes, {name: F.lit(name) for name in sizes}), F.lit(next(iter(sizes))))
    driver = F.when(F.col("prior_total_maintenance_cost").isNotNull(), largest).otherwise("no_prior_period")
    residual = (
        change.cast("double")
        - F.coalesce(F.col("_vol"), F.lit(0.0))
        - F.coalesce(F.col("_mix"), F.lit(0.0))
        - F.coalesce(F.col("_unit"), F.lit(0.0))
    )
    return effects.select(
        "property_id", "month_start_date", "property_name", "market_id", "property_class",
        "active_rentable_units", "work_order_count", "high_priority_count",
        "total_maintenance_cost",
        round_to("cost_per_work_order", 6).alias("cost_per_work_order"),
        round_to("cost_per_active_unit", 6).alias("cost_per_active_unit"),
        "prior_work_order_count", "prior_total_maintenance_cost",
        round_to(C0, 6).alias("prior_cost_per_work_order"),
        round_to("_vol", 6).alias("volume_cost_effect"),
        round_to("_mix", 6).alias("severity_mix_cost_effect"),
        round_to("_unit", 6).alias("unit_cost_effect"),
        money(change).alias("total_cost_change"),
        round_to(residual, 6).alias("decomposition_residual"),
        driver.alias("primary_cost_driver"),
    )


def vendor_scorecard(
    performance: DataFrame, min_orders: int = 20, min_vendors: int = 2
) -> DataFrame:
    """Vendor cost, speed and SLA on validly closed orders against order-weighted peers of
    the same category and priority (peers include the vendor itself)."""
    keys = ["vendor_id", "vendor_name", "category", "priority"]
    closed = performance.filter(F.col("valid_closed_at").isNotNull())
    stats = closed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("comparable_completed_count"),
        F.sum(_seconds("resolution_hours")).alias("_secs"),
        F.sum("total_cost").alias("_cost"),
        F.count_if(F.col("resolution_sla_met")).alias("_met"),
    )
    n = F.col("comparable_completed_count")
    eligible = n >= min_orders
    staged = stats.withColumn("_eligible", eligible)
    peers = (
        staged.filter("_eligible")
        .groupBy("category", "priority")
        .agg(
            F.count(F.lit(1)).alias("_vendors"),
            F.sum("comparable_completed_count").alias("_pn"),
            F.sum("_secs").alias("_psecs"),
            F.sum("_cost").alias("_pcost"),
            F.sum("_met").alias("_pmet"),
        )
    )
    j = staged.join(peers, ["category", "priority"], "left")
    vendors = F.coalesce("_vendors", F.lit(0)).cast("long")
    comparable = F.col("_eligible") & (vendors >= min_vendors)
    own_cost = safe_div("_cost", n)
    own_hours = safe_div("_secs", n) / F.lit(3600.0)
    own_sla = safe_div(F.lit(100.0) * F.col("_met"), n)
    peer_cost = F.when(comparable, safe_div("_pcost", "_pn"))
    peer_hours = F.when(comparable, safe_div("_psecs", "_pn") / F.lit(3600.0))
    peer_sla = F.when(comparable, safe_div(F.lit(100.0) * F.col("_pmet"), F.col("_pn")))
    return j.select(
        *keys,
        "comparable_completed_count",
        own_hours.alias("average_resolution_hours"),
        own_cost.alias("average_cost_per_order"),
        own_sla.alias("resolution_sla_compliance_pct"),
        money("_cost").alias("total_cost"),
        vendors.alias("eligible_vendor_count"),
        peer_cost.alias("peer_average_cost_per_order"),
        peer_hours.alias("peer_average_resolution_hours"),
        peer_sla.alias("peer_resolution_sla_compliance_pct"),
        (own_cost - peer_cost).alias("cost_per_order_delta"),
        (own_hours - peer_hours).alias("resolution_hours_delta"),
        (own_sla - peer_sla).alias("sla_compliance_percentage_point_delta"),
        F.when(~F.col("_eligible"), "insufficient_vendor_sample")
        .when(vendors < min_vendors, "insufficient_peer_vendors")
        .otherwise("comparable")
        .alias("comparison_status"),
    )


# Size of the quantile sketches: ranks are off by about 0.1 percent, a tenth of what the report allows.
SKETCH_SIZE = 4096
PERCENTILE_WINDOWS = (1, 12)


def repair_time_percentiles(performance: DataFrame, policy: DataFrame, as_of: AsOf | None = None) -> DataFrame:
    """Median and 90th percentile of repair hours per category and priority, by month and over twelve months.

    Orders are read once into a mergeable quantile sketch per month. Longer windows merge the sketches of their
    months. The number of orders is exact, the percentiles' ranks are within one percent. The policy is the latest of each priority.
    """
    t = AsOf.of(as_of)
    group = ["month_start_date", "category", "priority"]
    monthly = (
        performance.filter(F.col("resolution_hours").isNotNull())
        .groupBy(month_start(F.to_date("valid_closed_at")).alias("month_start_date"), "category", "priority")
        .agg(F.kll_sketch_agg_double("resolution_hours", F.lit(SKETCH_SIZE)).alias("_sketch"), F.count(F.lit(1)).alias("_n"))
    )
    # A month's sketch counts in every window that ends in it or up to eleven months later.
    windows = F.explode(F.array(*[
        F.struct(F.lit(length).alias("window_months"), F.lit(later).alias("later"))
        for length in PERCENTILE_WINDOWS for later in range(length)
    ])).alias("_window")
    merged = (
        monthly.select("*", windows)
        .select(
            F.add_months("month_start_date", F.col("_window.later")).alias("month_start_date"),
            F.col("_window.window_months").alias("window_months"), "category", "priority", "_sketch", "_n",
        )
        .filter(F.col("month_start_date").isin(history_months(t)))
        .groupBy(*group, "window_months")
        .agg(F.kll_merge_agg_double("_sketch", F.lit(SKETCH_SIZE)).alias("_sketch"), F.sum("_n").alias("closed_count"))
    )
    targets = policy.groupBy("priority").agg(F.max_by("resolution_target_hours", "effective_from").alias("resolution_target_hours"))
    return merged.join(F.broadcast(targets), "priority", "left").select(
        "month_start_date", "window_months", "category", "priority", "closed_count",
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)).alias("median_hours"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.9)).alias("p90_hours"),
        "resolution_target_hours",
    )
