"""Release checks: tests of the raw delivery and assertions over the built reports, and
whether the reports may go out.

A check blocks the release on any violation, except where reports or raw rows are known to
differ: raw orphans (dropped by cleaning), leases that share a boundary day, and reports that
treat posting times or small cohorts differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import quality
from .portfolio import Portfolio

NOT_BLOCKING = {
    "check_relationship",
    "check_exclusive_ranges",
    "check_review_queue",
    "check_delinquency_ties",
    "check_backlog_ties",
}


class ReleaseBlocked(RuntimeError):
    """A blocking release check found violations."""


def release_checks(p: Portfolio, schema_problems: DataFrame) -> dict[str, DataFrame]:
    """The violations of every check over one portfolio, by name."""
    raw = p.raw
    failed = F.col("check_status") == "fail"
    return {
        "validate_source_schemas": schema_problems,
        "financial_controls": p.financial_controls.where(failed),
        "leasing_controls": p.leasing_controls.where(failed),
        "check_not_null": quality.check_not_null(raw),
        # Charges repeat in a delivery and cleaning collapses them.
        "check_unique": quality.check_unique(raw).where("table_name <> 'charges'"),
        "check_accepted_values": quality.check_accepted_values(raw),
        "check_relationship": quality.check_relationship(raw),
        "check_at_least_one": quality.check_at_least_one(raw),
        "check_range": quality.check_range(p.collections_monthly, p.daily_occupancy),
        "check_expression": quality.check_expression(
            p.daily_occupancy, p.maintenance_monthly, p.conform_work_orders
        ),
        "check_exclusive_ranges": quality.check_exclusive_ranges(p.clean_leases),
        "check_overallocated_charges": quality.check_overallocated_charges(
            p.conform_charges, p.conform_allocations, p.t
        ),
        "check_review_queue": quality.check_review_queue(p.property_pnl_monthly, p.financial_review_queue),
        "check_contribution": quality.check_contribution(p.portfolio_contribution),
        "check_delinquency_ties": quality.check_delinquency_ties(p.delinquency_aging, p.reconcile_receivables),
        "check_expiration_cluster": quality.check_expiration_cluster(
            p.expiration_exposure, quality.EXPIRATION_CLUSTER_PROPERTY, quality.EXPIRATION_CLUSTER_BY,
            quality.EXPIRATION_CLUSTER_SIZE,
        ),
        "check_backlog_ties": quality.check_backlog_ties(p.backlog_monthly, p.operations_action_queue, p.t),
        "check_event_resolution": quality.check_event_resolution(
            p.conform_status_events, p.work_order_performance, p.t
        ),
    }


def summarise(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its violations; ``is_released`` is the same on all rows: true if no
    blocking check has a violation."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("violation_count")).select(
            F.lit(name).alias("check_name"), "violation_count", F.lit(name not in NOT_BLOCKING).alias("is_blocking")
        )
        for name, df in checks.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    stops = F.col("is_blocking") & (F.col("violation_count") > 0)
    return out.withColumn("is_released", ~F.max(stops).over(Window.partitionBy()))
