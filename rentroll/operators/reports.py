"""Report queries behind the three dashboards: scoping, headline figures, trends, rankings
and worklists.

Rankings and worklists grow with the portfolio, so their positions come from a distributed
range sort (see ``functions.ranking``); top-k panels use ``orderBy().limit(k)``, which Spark
executes as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import AsOf
from ..functions.numeric import money, safe_div
from ..functions.ranking import with_position


def _date(value: dt.date | str | None, default: dt.date) -> dt.date:
    if value is None:
        return default
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def in_scope(df: DataFrame, property_ids: Sequence[str] | None) -> DataFrame:
    """Rows of the chosen properties; an empty or missing list means all."""
    if not property_ids:
        return df
    return df.filter(F.col("property_id").isin(list(property_ids)))


def latest_period(df: DataFrame, period_col: str, date: dt.date | None = None) -> Column:
    """Largest period value (on or before ``date``) over the whole report, as a scalar."""
    rows = df if date is None else df.filter(F.col(period_col) <= F.lit(date))
    return rows.select(F.max(period_col)).scalar()


def scope_report(
    df: DataFrame,
    property_ids: Sequence[str] | None = None,
    date: dt.date | str | None = None,
    period_col: str = "performance_month",
) -> DataFrame:
    """Rows of the report's latest period on or before ``date`` for the chosen properties.

    The period is chosen over the whole report before the property filter, so a filter
    that matches nothing gives no rows and never moves the period.
    """
    d = _date(date, AsOf().as_of)
    latest = latest_period(df, period_col, d)
    return in_scope(df.filter(F.col(period_col) == latest), property_ids)


def active_properties(properties: DataFrame, date: dt.date | str | None = None) -> DataFrame:
    """Properties active on the date, sorted by name."""
    d = F.lit(_date(date, AsOf().as_of))
    active = properties.filter(
        (F.col("active_from") <= d) & (F.col("active_to").isNull() | (F.col("active_to") >= d))
    )
    return active.select("property_id", "property_name").orderBy("property_name", "property_id")


def scope_latest_month(
    pnl: DataFrame, property_ids: Sequence[str] | None = None, date: dt.date | str | None = None
) -> DataFrame:
    """NOI of the chosen properties in the latest month on or before the date."""
    return scope_report(pnl, property_ids, date).select("property_id", "performance_month", "noi")


def financial_kpis(
    pnl: DataFrame, property_ids: Sequence[str] | None = None, date: dt.date | str | None = None
) -> DataFrame:
    """One row of headline figures; the margin is a ratio of sums."""
    rows = scope_report(pnl, property_ids, date)
    return rows.agg(
        F.max("performance_month").alias("performance_month"),
        money(F.sum("operating_revenue")).alias("operating_revenue"),
        money(F.sum("operating_expense")).alias("operating_expense"),
        money(F.sum("noi")).alias("noi"),
        money(F.sum("noi_favorable_variance")).alias("noi_favorable_variance"),
        safe_div(F.sum("noi"), F.sum("operating_revenue")).alias("noi_margin"),
    )


def top_review_items(
    queue: DataFrame,
    date: dt.date | str | None = None,
    k: int = 10,
    property_ids: Sequence[str] | None = None,
) -> DataFrame:
    """The k best-ranked review items; empty for dates before the queue's month."""
    d = F.lit(_date(date, AsOf().as_of))
    rows = in_scope(queue.filter(F.col("performance_month") <= d), property_ids)
    return rows.orderBy("review_rank").limit(k).select(
        "review_rank", "property_id", "property_name", "performance_month", "review_score",
        "review_priority", "recommended_action",
    )


def noi_trend(
    pnl: DataFrame, date: dt.date | str | None = None, property_ids: Sequence[str] | None = None
) -> DataFrame:
    """Monthly portfolio NOI, budget NOI, revenue and expense on or before the date."""
    d = F.lit(_date(date, AsOf().as_of))
    rows = in_scope(pnl.filter(F.col("performance_month") <= d), property_ids)
    return rows.groupBy("performance_month").agg(
        *[money(F.sum(c)).alias(c) for c in ("noi", "budget_noi", "operating_revenue", "operating_expense")]
    )


def variance_ranking(
    pnl: DataFrame, date: dt.date | str | None = None, property_ids: Sequence[str] | None = None
) -> DataFrame:
    """Latest budget variances, worst NOI shortfall first."""
    rows = scope_report(pnl, property_ids, date).select(
        "property_id", "property_name", "performance_month", "revenue_favorable_variance",
        "expense_favorable_variance", "noi_favorable_variance",
    )
    return with_position(
        rows, [F.asc_nulls_last("noi_favorable_variance"), F.asc("property_id")], "variance_position"
    )


def peer_gap_ranking(
    peers: DataFrame, date: dt.date | str | None = None, property_ids: Sequence[str] | None = None
) -> DataFrame:
    """Latest NOI-per-unit gaps to peers, largest shortfall first."""
    rows = scope_report(peers, property_ids, date).select(
        "property_id", "property_name", "performance_month", "noi_per_unit",
        "peer_average_noi_per_unit", "noi_per_unit_vs_peer",
    )
    return with_position(
        rows, [F.asc_nulls_last("noi_per_unit_vs_peer"), F.asc("property_id")], "gap_position"
    )


def expense_rollup(
    drivers: DataFrame, date: dt.date | str | None = None, property_ids: Sequence[str] | None = None
) -> DataFrame:
    """Latest month's expense per account name, largest yearly rise first."""
    rows = scope_report(drivers, property_ids, date)
    cols = ["actual_expense", "budget_expense", "prior_year_actual_expense", "expense_year_over_year_change"]
    return (
        rows.groupBy("account_name")
        .agg(*[money(F.sum(c)).alias(c) for c in cols])
        .orderBy(F.desc_nulls_last("expense_year_over_year_change"), "account_name")
    )


def collections_ranking(
    collections: DataFrame,
    date: dt.date | str | None = None,
    property_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Latest collection rates, weakest first, then the largest balance."""
    rows = scope_report(collections, property_ids, date).select(
        "property_id", "property_name", "performance_month",
        (F.col("collection_rate").cast("double") * F.lit(100.0)).alias("collection_rate_pct"),
        "outstanding_charge_balance", "collection_rate",
    )
    ranked = with_position(
        rows,
        [
            F.asc_nulls_last("collection_rate"),
            F.desc_nulls_last("outstanding_charge_balance"),
            F.asc("property_id"),
        ],
        "collections_position",
    )
    return ranked.drop("collection_rate")


def top_ledger_entries(
    drill: DataFrame,
    date: dt.date | str | None = None,
    k: int = 250,
    property_ids: Sequence[str] | None = None,
) -> DataFrame:
    """The k largest revenue and expense lines of the latest month."""
    rows = scope_report(drill, property_ids, date)
    return (
        rows.orderBy(F.desc(F.abs("actual_amount")), "property_name", "gl_entry_id")
        .limit(k)
        .select(
            "gl_entry_id", "property_name", "posting_date", "account_code", "account_name",
            "actual_amount", "entry_description",
        )
    )


def leasing_kpis(
    monthly_occupancy: DataFrame,
    exposure: DataFrame,
    aging: DataFrame,
    actions: DataFrame,
    as_of: AsOf | None = None,
    property_ids: Sequence[str] | None = None,
) -> DataFrame:
    """One row: occupancy at the date (ratio of sums), unmitigated rent, delinquent balance
    and the number of open leasing actions."""
    t = AsOf.of(as_of)
    rent = (
        in_scope(exposure, property_ids)
        .filter(F.col("mitigation_status") == "unmitigated")
        .agg(F.coalesce(F.sum("unmitigated_rent_exposure"), F.lit(0)))
        .scalar()
    )
    balance = in_scope(aging, property_ids).agg(F.coalesce(F.sum("outstanding_balance"), F.lit(0))).scalar()
    count = in_scope(actions, property_ids).agg(F.count(F.lit(1))).scalar()
    occ = in_scope(monthly_occupancy, property_ids).filter(F.col("month_end_date") == t.as_of_col)
    return occ.agg(
        safe_div(F.lit(100.0) * F.sum("occupied_units"), F.sum("active_rentable_units")).alias(
            "physical_occupancy_pct"
        )
    ).select(
        "physical_occupancy_pct",
        money(rent).alias("unmitigated_rent"),
        money(balance).alias("delinquent_balance"),
        count.cast("long").alias("open_action_count"),
    )


def occupancy_outlook(scenario: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Committed and scenario occupancy in long form."""
    return in_scope(scenario, property_ids).select(
        "property_id", "property_name", "forecast_month_end",
        F.col("committed_occupancy_pct").alias("committed"),
        F.col("base_scenario_occupancy_pct").alias("base_scenario"),
    ).unpivot(
        ["property_id", "property_name", "forecast_month_end"],
        ["committed", "base_scenario"],
        "series",
        "occupancy_pct",
    )


def expiration_ladder(exposure: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Expiring leases per month and mitigation status: count and rent."""
    return in_scope(exposure, property_ids).groupBy("expiration_month", "mitigation_status").agg(
        F.count(F.lit(1)).alias("lease_count"),
        money(F.sum("contractual_monthly_rent")).alias("contractual_monthly_rent"),
    )


def renewal_rates(renewals: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Expirations, renewals, turnovers and renewal percent per property name."""
    return (
        in_scope(renewals, property_ids)
        .groupBy("property_name")
        .agg(
            F.count(F.lit(1)).alias("expirations"),
            F.count_if("is_renewal").alias("renewals"),
            F.count_if("is_turnover").alias("turnovers"),
        )
        .withColumn("renewal_pct", safe_div(F.lit(100.0) * F.col("renewals"), F.col("expirations")))
    )


def vacancy_summary(vacancies: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Episodes, mean and longest vacancy per property name, longest mean first."""
    return (
        in_scope(vacancies, property_ids)
        .groupBy("property_name")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.avg(F.col("vacancy_days").cast("double")).alias("average_vacancy_days"),
            F.max("vacancy_days").alias("longest_vacancy_days"),
        )
        .orderBy(F.desc("average_vacancy_days"), "property_name")
    )


def aging_summary(aging: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Outstanding balance and charge count per ageing bucket."""
    return in_scope(aging, property_ids).groupBy("aging_bucket").agg(
        money(F.sum("outstanding_balance")).alias("outstanding_balance"),
        F.count(F.lit(1)).alias("charge_count"),
    )


def leasing_worklist(actions: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Leasing actions by priority score, highest first."""
    rows = in_scope(actions, property_ids).select(
        "action_id", "action_type", "property_name", "tenant_name", "priority_score", "priority_tier"
    )
    return with_position(
        rows, [F.desc_nulls_last("priority_score"), F.asc("action_id")], "worklist_position"
    )


def expiring_lease_worklist(exposure: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Expiring leases: those without a successor first, then the soonest."""
    rows = in_scope(exposure, property_ids).select(
        "lease_id", "property_name", "unit_number", "tenant_name", "expiration_date", "days_to_expiration",
        "contractual_monthly_rent", "mitigation_status", "successor_lease_id", "successor_signed_date", "is_mitigated",
    )
    order = ["is_mitigated", "days_to_expiration", "contractual_monthly_rent", "lease_id"]
    return with_position(rows, [F.asc(c) for c in order], "worklist_position").drop("is_mitigated")


def unpaid_charge_worklist(aging: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Unpaid rent charges: longest overdue first, then the largest balance."""
    rows = in_scope(aging, property_ids).select(
        "property_name", "unit_number", "tenant_name", "charge_id", "lease_id", "due_date", "net_charge_amount",
        "allocated_payment_amount", "outstanding_balance", "days_past_due", "aging_bucket",
    )
    order = [F.desc("days_past_due"), F.desc("outstanding_balance"), *map(F.asc, ("charge_id", "lease_id", "net_charge_amount"))]
    return with_position(rows, order, "worklist_position")


def operations_kpis(
    monthly: DataFrame, queue: DataFrame, property_ids: Sequence[str] | None = None
) -> DataFrame:
    """Headline maintenance figures of the latest month, as ratios of sums."""
    rows = in_scope(monthly.filter(F.col("month_start_date") == latest_period(monthly, "month_start_date")), property_ids)
    open_backlog = in_scope(queue, property_ids).agg(F.count(F.lit(1))).scalar()
    n, u = F.sum("work_order_count"), F.sum("active_rentable_units")
    return rows.agg(
        F.max("month_start_date").alias("month_start_date"),
        n.cast("long").alias("work_order_count"),
        safe_div(F.lit(100.0) * n, u).alias("work_orders_per_100_units"),
        safe_div(
            F.lit(100.0) * F.sum("resolution_sla_met_count"), F.sum("resolution_sla_eligible_count")
        ).alias("resolution_sla_pct"),
        safe_div(F.lit(100.0) * F.sum("reactive_count"), n).alias("reactive_pct"),
        safe_div(F.sum("total_maintenance_cost"), u).alias("cost_per_active_unit"),
    ).withColumn("open_backlog", open_backlog.cast("long"))


def _latest_month(monthly: DataFrame, property_ids=None) -> DataFrame:
    return in_scope(
        monthly.filter(F.col("month_start_date") == latest_period(monthly, "month_start_date")),
        property_ids,
    )


def service_ranking(
    monthly: DataFrame, backlog: DataFrame, property_ids: Sequence[str] | None = None
) -> DataFrame:
    """Latest month's service and backlog per property, most overdue first."""
    rows = _latest_month(monthly, property_ids).join(
        backlog.select("property_id", "month_start_date", "backlog_count", "breached_backlog_count"),
        ["property_id", "month_start_date"],
        "left",
    ).select(
        "property_id", "property_name", "work_order_count", "resolution_sla_compliance_pct",
        "backlog_count", "breached_backlog_count",
    )
    return with_position(
        rows,
        [
            F.desc_nulls_last("breached_backlog_count"),
            F.desc_nulls_last("work_order_count"),
            F.asc("property_id"),
        ],
        "service_position",
    )


def workload_trend(monthly: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Monthly orders per 100 units and reactive share, as ratios of sums."""
    n = F.sum("work_order_count")
    return in_scope(monthly, property_ids).groupBy("month_start_date").agg(
        safe_div(F.lit(100.0) * n, F.sum("active_rentable_units")).alias("work_orders_per_100_units"),
        safe_div(F.lit(100.0) * F.sum("reactive_count"), n).alias("reactive_share_pct"),
    )


def category_movers(categories: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Latest month's orders, change and cost per category, largest rise first."""
    return (
        _latest_month(categories, property_ids)
        .groupBy("category")
        .agg(
            F.sum("work_order_count").cast("long").alias("work_order_count"),
            F.sum("work_order_month_over_month_change").cast("long").alias(
                "work_order_month_over_month_change"
            ),
            money(F.sum("total_cost")).alias("total_cost"),
        )
        .orderBy(F.desc_nulls_last("work_order_month_over_month_change"), "category")
    )


def cost_per_unit_ranking(monthly: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Latest month's maintenance cost per active unit, highest first."""
    rows = _latest_month(monthly, property_ids).select(
        "property_id", "property_name", "total_maintenance_cost", "cost_per_active_unit"
    )
    return with_position(
        rows, [F.desc_nulls_last("cost_per_active_unit"), F.asc("property_id")], "cost_position"
    )


def cost_change_ranking(decomposition: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Latest month's cost change per property, largest absolute change first."""
    rows = _latest_month(decomposition, property_ids).select(
        "property_id", "property_name", "total_cost_change", "volume_cost_effect",
        "severity_mix_cost_effect", "unit_cost_effect", "primary_cost_driver",
    )
    return with_position(
        rows,
        [F.desc_nulls_last(F.abs("total_cost_change")), F.asc("property_id")],
        "change_position",
    )


def recurrence_summary(recurring: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Repeat repairs, distinct units and cost per property name and category."""
    return in_scope(recurring, property_ids).groupBy("property_name", "category").agg(
        F.count(F.lit(1)).alias("repeat_count"),
        F.countDistinct("unit_id").alias("distinct_units"),
        money(F.sum("total_cost")).alias("repeat_cost"),
    )


def open_order_worklist(queue: DataFrame, property_ids: Sequence[str] | None = None) -> DataFrame:
    """Open orders by priority weight, then age, heaviest and oldest first."""
    rows = in_scope(queue, property_ids).select(
        "work_order_id", "property_name", "priority", "priority_weight", "open_age_days",
        "recommended_action",
    )
    return with_position(
        rows,
        [
            F.desc_nulls_last("priority_weight"),
            F.desc_nulls_last("open_age_days"),
            F.asc("work_order_id"),
        ],
        "worklist_position",
    )


def vendor_outlier_worklist(scorecard: DataFrame) -> DataFrame:
    """Comparable vendors, dearest and slowest against peers first (never property-scoped)."""
    rows = scorecard.filter(F.col("comparison_status") == "comparable").select(
        "vendor_id", "vendor_name", "category", "priority", "cost_per_order_delta",
        "resolution_hours_delta", "sla_compliance_percentage_point_delta",
    )
    return with_position(
        rows,
        [
            F.desc_nulls_last("cost_per_order_delta"),
            F.desc_nulls_last("resolution_hours_delta"),
            F.asc("vendor_id"),
            F.asc("category"),
            F.asc("priority"),
        ],
        "outlier_position",
    )
