"""The three dashboards as sets of report panels for one property scope and date.

``*_panels`` return the panel DataFrames by name; ``serve`` lays any set of panels out as
(panel, row as JSON), the form a dashboard front end fetches; ranked panels carry their
position column inside the row. Each panel is
filtered at the scan by the property scope; only the small panel results are ever
collected, by the caller.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import reports
from .portfolio import Portfolio


def financial_panels(
    p: Portfolio, property_ids: Sequence[str] = (), date: dt.date | None = None
) -> dict[str, DataFrame]:
    """Headline, review queue, trend, variance, peer, expense, collections and ledger panels."""
    d = date or p.t.as_of
    return {
        "headline": reports.financial_kpis(p.property_pnl_monthly, property_ids, d),
        "review_queue": reports.top_review_items(p.financial_review_queue, d, 10, property_ids),
        "noi_trend": reports.noi_trend(p.property_pnl_monthly, d, property_ids).orderBy("performance_month"),
        "variance": reports.variance_ranking(p.property_pnl_monthly, d, property_ids),
        "peer_gaps": reports.peer_gap_ranking(p.peer_performance, d, property_ids),
        "expenses": reports.expense_rollup(p.expense_drivers, d, property_ids),
        "collections": reports.collections_ranking(p.collections_monthly, d, property_ids),
        "ledger": reports.top_ledger_entries(p.ledger_drillthrough, d, 250, property_ids),
    }


def leasing_panels(p: Portfolio, property_ids: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Headline, outlook, ladder, renewal, vacancy, ageing and worklist panels."""
    return {
        "headline": reports.leasing_kpis(
            p.monthly_occupancy, p.expiration_exposure, p.delinquency_aging, p.leasing_action_queue,
            p.t, property_ids,
        ),
        "outlook": reports.occupancy_outlook(p.occupancy_scenario, property_ids),
        "expiration_ladder": reports.expiration_ladder(p.expiration_exposure, property_ids),
        "renewals": reports.renewal_rates(p.renewal_turnover, property_ids),
        "vacancies": reports.vacancy_summary(p.vacancy_episodes, property_ids),
        "ageing": reports.aging_summary(p.delinquency_aging, property_ids),
        "worklist": reports.leasing_worklist(p.leasing_action_queue, property_ids),
        "expiring_leases": reports.expiring_lease_worklist(p.expiration_exposure, property_ids),
        "unpaid_charges": reports.unpaid_charge_worklist(p.delinquency_aging, property_ids),
    }


def operations_panels(p: Portfolio, property_ids: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Headline, service, workload, category, cost, repeat-repair and worklist panels."""
    return {
        "headline": reports.operations_kpis(p.maintenance_monthly, p.operations_action_queue, property_ids),
        "service": reports.service_ranking(p.maintenance_monthly, p.backlog_monthly, property_ids),
        "workload_trend": reports.workload_trend(p.maintenance_monthly, property_ids),
        "category_movers": reports.category_movers(p.category_monthly, property_ids),
        "cost_per_unit": reports.cost_per_unit_ranking(p.maintenance_monthly, property_ids),
        "cost_change": reports.cost_change_ranking(p.cost_decomposition, property_ids),
        "repeat_repairs": reports.recurrence_summary(p.recurring_issues, property_ids),
        "open_orders": reports.open_order_worklist(p.operations_action_queue, property_ids),
        # The vendor list is shared across properties and never scoped.
        "vendor_outliers": reports.vendor_outlier_worklist(p.vendor_scorecard),
    }


def serve(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels in one long frame: (panel, row_json)."""
    parts = [
        df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        for name, df in panels.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
