"""Named jobs: each takes a Spark session and the root path of a raw delivery and returns
the query's result DataFrame for one reporting date (default 2026-06-30).

A job reads the raw tables with their declared schemas, so every result is computed from
the delivery as a whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import AsOf
from ..operators import clean, conform, financial, leasing, quality, reports
from ..sources import reader
from ..sources.schemas import KEY_COLUMNS
from .portfolio import Portfolio


def _p(spark: SparkSession, path: str, as_of=None) -> Portfolio:
    return Portfolio.from_path(spark, path, as_of)


# Sources ------------------------------------------------------------------------------
def validate_source_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Declared columns that are missing from a raw table or stored with another type."""
    return reader.validate_source_schemas(spark, path)


def source_load_status(spark: SparkSession, path: str) -> DataFrame:
    """Row count and latest load time of every raw table, before cleaning."""
    return reader.source_load_status(reader.read_sources(spark, path))


# Cleaning and conforming ----------------------------------------------------------------
def clean_properties(spark, path, as_of=None):
    """Valid properties with trimmed names and upper-cased market and class codes."""
    return _p(spark, path, as_of).clean_properties


def clean_units(spark, path, as_of=None):
    """Valid units with a non-negative market rent and a consistent active interval."""
    return _p(spark, path, as_of).clean_units


def clean_tenants(spark, path, as_of=None):
    """Tenants with an id and a creation date; names trimmed."""
    return _p(spark, path, as_of).clean_tenants


def clean_vendors(spark, path, as_of=None):
    """Maintenance vendors with an id and a consistent active interval."""
    return _p(spark, path, as_of).clean_vendors


def clean_rent_benchmarks(spark, path):
    """Valid public fair-market rents by market, bedrooms and fiscal year."""
    return clean.clean_rent_benchmarks(reader.read_sources(spark, path, ("rent_benchmarks",))["rent_benchmarks"])


def dim_rent_benchmarks(spark, path):
    """Rent benchmarks, one row per market, fiscal year and bedrooms."""
    return conform.dim_rent_benchmarks(clean_rent_benchmarks(spark, path))


def clean_leases(spark, path, as_of=None):
    """Valid lease terms without those overlapping an earlier term of the same unit."""
    return _p(spark, path, as_of).clean_leases


def clean_charges(spark, path, as_of=None):
    """Valid billed charges with exact repeats collapsed."""
    return _p(spark, path, as_of).clean_charges


def clean_payments(spark, path, as_of=None):
    """Payments with an id, a date and a non-negative amount."""
    return _p(spark, path, as_of).clean_payments


def clean_allocations(spark, path, as_of=None):
    """Payment-to-charge allocations whose payment and charge share property and tenant."""
    return _p(spark, path, as_of).clean_allocations


def clean_gl_entries(spark, path, as_of=None, excluded_journals: Sequence[str] | None = None):
    """Valid ledger lines outside the excluded journals, by default the adjustments booked after a sale."""
    return Portfolio.from_path(spark, path, as_of, excluded_journals=excluded_journals).clean_gl_entries


def clean_budgets(spark, path, as_of=None):
    """Valid monthly budget rows, months truncated to their first day."""
    return _p(spark, path, as_of).clean_budgets


def clean_work_orders(spark, path, as_of=None):
    """Valid work orders of a known vendor."""
    return _p(spark, path, as_of).clean_work_orders


def clean_status_events(spark, path, as_of=None):
    """Status events of valid orders, not before the opening, with a positive sequence."""
    return _p(spark, path, as_of).clean_status_events


def conform_charges(spark, path, as_of=None):
    """Charges tied to their lease, with write-off and net amounts."""
    return _p(spark, path, as_of).conform_charges


def conform_allocations(spark, path, as_of=None):
    """Allocations to conformed charges, carrying the charge's property, unit, lease and tenant."""
    return _p(spark, path, as_of).conform_allocations


def conform_work_orders(spark, path, as_of=None):
    """Valid work orders with their total cost."""
    return _p(spark, path, as_of).conform_work_orders


def conform_status_events(spark, path, as_of=None):
    """Status events with their order's property and unit."""
    return _p(spark, path, as_of).conform_status_events


def dim_units(spark, path, as_of=None):
    """Valid units of valid properties."""
    return _p(spark, path, as_of).dim_units


# Reconciliations ------------------------------------------------------------------------
def reconcile_journals(spark, path, as_of=None):
    """Debit and credit totals per journal, property and date, balanced or not."""
    return _p(spark, path, as_of).reconcile_journals


def reconcile_receivables(spark, path, as_of=None):
    """Receivable roll-forward per property, tenant and lease as of the date."""
    return _p(spark, path, as_of).reconcile_receivables


def reconcile_payments(spark, path, as_of=None):
    """Applied and unapplied amount of each posted payment."""
    return _p(spark, path, as_of).reconcile_payments


# Financial ------------------------------------------------------------------------------
def property_pnl_monthly(spark, path, as_of=None):
    """Monthly revenue, expense and NOI per property against budget, with prior-period changes."""
    return _p(spark, path, as_of).property_pnl_monthly


def expense_drivers(spark, path, as_of=None):
    """Monthly expense per property and account against budget and a year earlier."""
    return _p(spark, path, as_of).expense_drivers


def collections_monthly(spark, path, as_of=None):
    """Collection rate and outstanding balance per property and due month."""
    return _p(spark, path, as_of).collections_monthly


def peer_performance(spark, path, as_of=None, min_cohort: int = 3):
    """NOI and revenue per unit against the leave-one-out average of market-and-class peers, in cohorts of a least size."""
    return financial.peer_performance(_p(spark, path, as_of).property_pnl_monthly, min_cohort)


def portfolio_contribution(spark, path, as_of=None):
    """Each property's share of monthly portfolio NOI and adverse variance."""
    return _p(spark, path, as_of).portfolio_contribution


def financial_review_queue(spark, path, as_of=None):
    """Properties of the latest month ranked by a weighted shortfall score, with an action."""
    return _p(spark, path, as_of).share("property_pnl_monthly").financial_review_queue


def ledger_drillthrough(spark, path, as_of=None):
    """Revenue and expense ledger lines with signed amounts, for drill-through."""
    return _p(spark, path, as_of).ledger_drillthrough


def financial_controls(spark, path, as_of=None):
    """Eight cross-ledger tie-out controls."""
    return _p(spark, path, as_of).share("conform_charges", "conform_allocations").financial_controls


# Leasing --------------------------------------------------------------------------------
def rent_roll(spark, path, as_of=None):
    """Every rentable unit with its resident, lease term, rent against market rent and balance."""
    return _p(spark, path, as_of).rent_roll


def tenant_statement(spark, path, as_of=None):
    """Charges, write-offs and applied payments of every lease with the running balance."""
    return _p(spark, path, as_of).tenant_statement


def daily_occupancy(spark, path, as_of=None):
    """Rentable, occupied and vacant units per property and day."""
    return _p(spark, path, as_of).daily_occupancy


def monthly_occupancy(spark, path, as_of=None):
    """Daily occupancy on each month's last day."""
    return _p(spark, path, as_of).monthly_occupancy


def renewal_turnover(spark, path, as_of=None):
    """Completed expirations classified as renewal, turnover or neither."""
    return _p(spark, path, as_of).renewal_turnover


def vacancy_episodes(spark, path, as_of=None):
    """Closed vacancy gaps between a turned-over lease and the next lease of the unit."""
    return _p(spark, path, as_of).vacancy_episodes


def expiration_exposure(spark, path, as_of=None):
    """Leases expiring within a year and the rent at risk without a signed successor."""
    return _p(spark, path, as_of).expiration_exposure


def occupancy_scenario(spark, path, as_of=None):
    """Forward month-end occupancy: committed units plus expected re-occupancy."""
    return _p(spark, path, as_of).occupancy_scenario


def delinquency_aging(spark, path, as_of=None):
    """Unpaid rent charges with their balance and ageing bucket."""
    return _p(spark, path, as_of).delinquency_aging


def leasing_action_queue(spark, path, as_of=None):
    """Scored worklist of unmitigated expirations and delinquent balances."""
    return _p(spark, path, as_of).leasing_action_queue


def leasing_controls(spark, path, as_of=None):
    """Receivables reconcile, and the lease feed is fresh as of the date."""
    return _p(spark, path, as_of).leasing_controls


# Maintenance ----------------------------------------------------------------------------
def work_order_performance(spark, path, as_of=None):
    """Per order: status at the cutoff, response and resolution hours, SLA outcome."""
    return _p(spark, path, as_of).work_order_performance


def maintenance_monthly(spark, path, as_of=None):
    """Monthly workload, SLA compliance and cost per property, zero-filled."""
    return _p(spark, path, as_of).maintenance_monthly


def category_monthly(spark, path, as_of=None):
    """Monthly order count and cost per property and category, with changes."""
    return _p(spark, path, as_of).category_monthly


def backlog_monthly(spark, path, as_of=None):
    """Open backlog at each month end per property: size, urgent, overdue, age."""
    return _p(spark, path, as_of).backlog_monthly


def operations_action_queue(spark, path, as_of=None):
    """Orders open at the cutoff, weighted by priority, with the next action."""
    return _p(spark, path, as_of).operations_action_queue


def recurring_issues(spark, path, as_of=None, days: int = 90):
    """Orders opened within the window after a close on the same unit and category."""
    p = _p(spark, path, as_of)
    from ..operators import maintenance

    return maintenance.recurring_issues(p.work_order_performance, p.conform_status_events, days)


def cost_decomposition(spark, path, as_of=None):
    """Monthly maintenance cost change split into volume, mix and unit-cost effects."""
    return _p(spark, path, as_of).cost_decomposition


def vendor_scorecard(spark, path, as_of=None, min_orders: int = 20, min_vendors: int = 2):
    """Vendor cost, speed and SLA against order-weighted peers of the same category and priority."""
    from ..operators import maintenance

    return maintenance.vendor_scorecard(_p(spark, path, as_of).work_order_performance, min_orders, min_vendors)


# Data quality ---------------------------------------------------------------------------
def check_not_null(spark, path):
    """Required raw columns holding NULLs."""
    return quality.check_not_null(reader.read_sources(spark, path))


def check_unique(spark, path):
    """Identifiers repeated within a raw table."""
    return quality.check_unique(reader.read_sources(spark, path))


def check_accepted_values(spark, path):
    """Code values outside their allowed sets after normalisation."""
    return quality.check_accepted_values(reader.read_sources(spark, path))


def check_relationship(spark, path):
    """Raw reference keys with no parent row."""
    return quality.check_relationship(reader.read_sources(spark, path))


def check_at_least_one(spark, path):
    """Raw columns without any value."""
    return quality.check_at_least_one(reader.read_sources(spark, path))


def audit_raw_ledgers(spark, path):
    """Orphans, unbalanced journals and revenue/cash tie-outs of the raw delivery."""
    return quality.audit_raw_ledgers(reader.read_sources(spark, path))


def check_range(spark, path, as_of=None):
    """Collection rates and occupancy percentages outside their bounds."""
    p = _p(spark, path, as_of)
    return quality.check_range(p.collections_monthly, p.daily_occupancy)


def check_expression(spark, path, as_of=None):
    """Report rows whose arithmetic invariants do not hold."""
    p = _p(spark, path, as_of)
    return quality.check_expression(p.daily_occupancy, p.maintenance_monthly, p.conform_work_orders)


def check_exclusive_ranges(spark, path, as_of=None):
    """Leases of a unit that overlap or touch the next lease."""
    return quality.check_exclusive_ranges(_p(spark, path, as_of).clean_leases)


def check_overallocated_charges(spark, path, as_of=None):
    """Conformed charges allocated beyond their net amount."""
    p = _p(spark, path, as_of)
    return quality.check_overallocated_charges(p.conform_charges, p.conform_allocations, p.t)


def check_review_queue(spark, path, as_of=None):
    """One row when the review queue misses properties, months or ranks."""
    p = _p(spark, path, as_of)
    return quality.check_review_queue(p.property_pnl_monthly, p.financial_review_queue)


def check_contribution(spark, path, as_of=None):
    """Months whose property NOI or contribution shares do not add up."""
    return quality.check_contribution(_p(spark, path, as_of).portfolio_contribution)


def check_delinquency_ties(spark, path, as_of=None):
    """Leases whose aged balance differs from the reconciled receivable."""
    p = _p(spark, path, as_of)
    return quality.check_delinquency_ties(p.delinquency_aging, p.reconcile_receivables)


def check_expiration_cluster(
    spark, path, as_of=None,
    property_id: str = quality.EXPIRATION_CLUSTER_PROPERTY,
    by: dt.date = quality.EXPIRATION_CLUSTER_BY,
    n: int = quality.EXPIRATION_CLUSTER_SIZE,
):
    """One row when a known cluster of unmitigated expirations is not detected."""
    return quality.check_expiration_cluster(_p(spark, path, as_of).expiration_exposure, property_id, by, n)


def check_backlog_ties(spark, path, as_of=None):
    """Properties whose last backlog differs from the open-order queue."""
    p = _p(spark, path, as_of)
    return quality.check_backlog_ties(p.backlog_monthly, p.operations_action_queue, p.t)


def check_event_resolution(spark, path, as_of=None):
    """Orders whose status or close time disagrees with their event log."""
    p = _p(spark, path, as_of)
    return quality.check_event_resolution(p.conform_status_events, p.work_order_performance, p.t)


def compare_rebuilds(spark, path, as_of=None):
    """maintenance_monthly built twice, the second time from raw tables dealt out anew by their
    ids, and every difference between the two results."""
    raw = reader.read_sources(spark, path)
    a = Portfolio(spark, raw, as_of).maintenance_monthly
    reshuffled = {name: df.repartition(KEY_COLUMNS[name]) for name, df in raw.items()}
    b = Portfolio(spark, reshuffled, as_of).maintenance_monthly
    return quality.diff_tables(spark, a, b, ["property_id", "month_start_date"])


# Report queries -------------------------------------------------------------------------
def _day(date: dt.date | None, as_of) -> dt.date:
    """The date asked for, or else the reporting date."""
    return date or AsOf.of(as_of).as_of


def active_properties(spark, path, date: dt.date | None = None, as_of=None):
    """Properties active on the date, by name."""
    return reports.active_properties(_p(spark, path, as_of).clean_properties, _day(date, as_of))


def scope_latest_month(
    spark, path, property_ids: Sequence[str] = (), date: dt.date | None = None, as_of=None, report: str = "property_pnl_monthly"
):
    """NOI rows of the latest month on or before the date for the chosen properties, from any monthly report with an NOI."""
    return reports.scope_latest_month(getattr(_p(spark, path, as_of), report), property_ids, _day(date, as_of))


def financial_kpis(spark, path, property_ids: Sequence[str] = (), date: dt.date | None = None, as_of=None):
    """Headline revenue, expense, NOI, variance and margin of the latest month."""
    return reports.financial_kpis(_p(spark, path, as_of).property_pnl_monthly, property_ids, _day(date, as_of))


def top_review_items(spark, path, date: dt.date | None = None, k: int = 10, property_ids: Sequence[str] = (), as_of=None):
    """The k best-ranked items of the financial review queue."""
    return reports.top_review_items(_p(spark, path, as_of).financial_review_queue, _day(date, as_of), k, property_ids)


def noi_trend(spark, path, date: dt.date | None = None, property_ids: Sequence[str] = (), as_of=None):
    """Portfolio monthly NOI, budget NOI, revenue and expense."""
    return reports.noi_trend(_p(spark, path, as_of).property_pnl_monthly, _day(date, as_of), property_ids)


def variance_ranking(spark, path, date: dt.date | None = None, property_ids: Sequence[str] = (), as_of=None):
    """Latest budget variances per property, worst NOI shortfall first."""
    return reports.variance_ranking(_p(spark, path, as_of).property_pnl_monthly, _day(date, as_of), property_ids)


def peer_gap_ranking(spark, path, date: dt.date | None = None, property_ids: Sequence[str] = (), as_of=None):
    """Latest NOI-per-unit gaps to peers, largest shortfall first."""
    return reports.peer_gap_ranking(_p(spark, path, as_of).peer_performance, _day(date, as_of), property_ids)


def expense_rollup(spark, path, date: dt.date | None = None, property_ids: Sequence[str] = (), as_of=None):
    """Latest month's expense per account, largest yearly rise first."""
    return reports.expense_rollup(_p(spark, path, as_of).expense_drivers, _day(date, as_of), property_ids)


def collections_ranking(spark, path, date: dt.date | None = None, property_ids: Sequence[str] = (), as_of=None):
    """Latest collection rates per property, weakest first."""
    return reports.collections_ranking(_p(spark, path, as_of).collections_monthly, _day(date, as_of), property_ids)


def top_ledger_entries(spark, path, date: dt.date | None = None, k: int = 250, property_ids: Sequence[str] = (), as_of=None):
    """The k largest revenue and expense lines of the latest month."""
    return reports.top_ledger_entries(_p(spark, path, as_of).ledger_drillthrough, _day(date, as_of), k, property_ids)


def leasing_kpis(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Headline occupancy, rent at risk, delinquent balance and open actions."""
    p = _p(spark, path, as_of)
    return reports.leasing_kpis(
        p.monthly_occupancy, p.expiration_exposure, p.delinquency_aging, p.leasing_action_queue, p.t,
        property_ids,
    )


def occupancy_outlook(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Committed and scenario occupancy in long form."""
    return reports.occupancy_outlook(_p(spark, path, as_of).occupancy_scenario, property_ids)


def expiration_ladder(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Expirations per month and mitigation status: count and rent."""
    return reports.expiration_ladder(_p(spark, path, as_of).expiration_exposure, property_ids)


def renewal_rates(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Expirations, renewals, turnovers and renewal percent per property."""
    return reports.renewal_rates(_p(spark, path, as_of).renewal_turnover, property_ids)


def vacancy_summary(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Vacancy episodes, mean and longest days per property."""
    return reports.vacancy_summary(_p(spark, path, as_of).vacancy_episodes, property_ids)


def aging_summary(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Outstanding balance and charge count per ageing bucket."""
    return reports.aging_summary(_p(spark, path, as_of).delinquency_aging, property_ids)


def leasing_worklist(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """The leasing action queue in working order."""
    return reports.leasing_worklist(_p(spark, path, as_of).leasing_action_queue, property_ids)


def expiring_lease_worklist(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Leases that expire within twelve months in working order."""
    return reports.expiring_lease_worklist(_p(spark, path, as_of).expiration_exposure, property_ids)


def unpaid_charge_worklist(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Unpaid rent charges in the order in which to collect them."""
    return reports.unpaid_charge_worklist(_p(spark, path, as_of).delinquency_aging, property_ids)


def operations_kpis(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Headline maintenance figures of the latest month."""
    p = _p(spark, path, as_of)
    return reports.operations_kpis(p.maintenance_monthly, p.operations_action_queue, property_ids)


def service_ranking(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Latest service level and backlog per property, most overdue first."""
    p = _p(spark, path, as_of)
    return reports.service_ranking(p.maintenance_monthly, p.backlog_monthly, property_ids)


def workload_trend(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Portfolio monthly orders per 100 units and reactive share."""
    return reports.workload_trend(_p(spark, path, as_of).maintenance_monthly, property_ids)


def category_movers(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Latest month's orders per category, largest rise first."""
    return reports.category_movers(_p(spark, path, as_of).category_monthly, property_ids)


def cost_per_unit_ranking(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Latest maintenance cost per active unit, highest first."""
    return reports.cost_per_unit_ranking(_p(spark, path, as_of).maintenance_monthly, property_ids)


def cost_change_ranking(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Latest monthly cost change per property with its main driver."""
    return reports.cost_change_ranking(_p(spark, path, as_of).cost_decomposition, property_ids)


def recurrence_summary(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Repeat repairs per property and category."""
    return reports.recurrence_summary(_p(spark, path, as_of).recurring_issues, property_ids)


def open_order_worklist(spark, path, as_of=None, property_ids: Sequence[str] = ()):
    """Open orders, heaviest priority and oldest first."""
    return reports.open_order_worklist(_p(spark, path, as_of).operations_action_queue, property_ids)


def vendor_outlier_worklist(spark, path, as_of=None):
    """Comparable vendors dearer or slower than their peers, dearest first."""
    return reports.vendor_outlier_worklist(_p(spark, path, as_of).vendor_scorecard)


# Residents and the rental market ---------------------------------------------------------
def delinquency_migration(spark, path, as_of=None):
    """Tenants and balances that moved between ageing buckets, month by month."""
    return _p(spark, path, as_of).share("conform_charges").delinquency_migration


def resident_stays(spark, path, as_of=None):
    """Length and rent change of each resident's stay over all renewals."""
    return _p(spark, path, as_of).resident_stays


def rent_benchmark_comparison(spark, path, as_of=None, fiscal_year: int = 2026):
    """Rents per property and bedroom count beside the public fair-market rent."""
    p = _p(spark, path, as_of)
    return leasing.rent_benchmark_comparison(
        p.rent_roll, p.clean_properties, p.raw["rental_units"], dim_rent_benchmarks(spark, path), fiscal_year
    )


# Cash, rent and vacancies -----------------------------------------------------------------
def apply_open_cash(spark, path, as_of=None):
    """Proposed allocations of money that no charge has received to the tenant's oldest unpaid rent."""
    return _p(spark, path, as_of).apply_open_cash


def trace_control_breaks(spark, path, as_of=None):
    """Properties and months in which rent or cash differs between the ledger and its subledger."""
    return _p(spark, path, as_of).trace_control_breaks


def potential_rent_to_cash(spark, path, as_of=None):
    """How potential rent at market rates shrinks to cash, per property and month."""
    return _p(spark, path, as_of).potential_rent_to_cash


def portfolio_rollup(spark, path, as_of=None):
    """Revenue, expense and budget from the whole portfolio down to property and account."""
    return _p(spark, path, as_of).portfolio_rollup


def vacancy_duration_curve(spark, path, as_of=None):
    """Share of units still vacant after so many days, per market and class."""
    return _p(spark, path, as_of).vacancy_duration_curve


# Published tables -------------------------------------------------------------------------
def repair_time_percentiles(spark, path, out_root: str | None = None, as_of=None):
    """Median and slow repair times; publishes the service-level policy beside them as ``out_root/sla_policy``."""
    from ..sources.sink import fresh_folder, publish

    p = _p(spark, path, as_of)
    publish(spark, p.dim_sla_policy, f"{out_root or fresh_folder(spark, 'rentroll-policy')}/sla_policy")
    return p.repair_time_percentiles


def portfolio_calendar(spark, path, out_root: str | None = None, as_of=None):
    """The day calendar with each day's events, published as ``out_root/calendar``."""
    from ..sources.sink import fresh_folder, publish

    return publish(spark, _p(spark, path, as_of).portfolio_calendar, f"{out_root or fresh_folder(spark, 'rentroll-calendar')}/calendar")


def refresh_monthly_reports(
    spark, path, published_root: str | None = None, as_of=None, delivered_at: dt.datetime = dt.datetime(2026, 6, 1)
):
    """Publish the monthly reports as they were before ``delivered_at``, refresh them from the whole delivery and list
    what changed. Only months that changed are written again."""
    from ..sources.sink import fresh_folder
    from .refresh import refresh_after_delivery

    return refresh_after_delivery(spark, _p(spark, path, as_of), published_root or fresh_folder(spark, "rentroll-monthly"), delivered_at)


def live_order_board(spark, path, board: str | None = None, as_of=None):
    """Take in the status events as a stream and return the board of work orders after the last one.

    The board lives below ``board``; a run that was stopped goes on from there."""
    from ..sources.sink import fresh_folder
    from ..streaming.order_board import order_status, read_event_stream, read_order_board, start_order_board

    board, p = board or fresh_folder(spark, "rentroll-board"), _p(spark, path, as_of)
    events = read_event_stream(spark, f"{path}/work_order_status_history*")
    start_order_board(order_status(events, p.conform_work_orders, p.dim_sla_policy, p.t), board, once=True).awaitTermination()
    return read_order_board(spark, board)


# Dashboards, release gate and warehouse build -------------------------------------------
def financial_dashboard(spark, path, property_ids: Sequence[str] = (), date: dt.date | None = None, as_of=None):
    """Financial dashboard panels for a property scope and date, as (panel, row_json)."""
    from .dashboards import financial_panels, serve

    p = _p(spark, path, as_of).share("conform_charges", "property_pnl_monthly", "collections_monthly")
    return serve(financial_panels(p, property_ids, _day(date, as_of)))


def leasing_dashboard(spark, path, property_ids: Sequence[str] = (), as_of=None):
    """Leasing dashboard panels for a property scope, as (panel, row_json)."""
    from .dashboards import leasing_panels, serve

    p = _p(spark, path, as_of).share("conform_charges", "delinquency_aging", "expiration_exposure")
    return serve(leasing_panels(p, property_ids))


def operations_dashboard(spark, path, property_ids: Sequence[str] = (), as_of=None):
    """Maintenance dashboard panels for a property scope, as (panel, row_json)."""
    from .dashboards import operations_panels, serve

    return serve(operations_panels(_p(spark, path, as_of), property_ids))


def run_release_checks(spark, path, as_of=None):
    """One row per release check and, on every row, whether the reports may go out."""
    from .release import release_checks, summarise

    p = _p(spark, path, as_of).share("conform_charges", "conform_allocations", "property_pnl_monthly")
    return summarise(release_checks(p, reader.validate_source_schemas(spark, path)))


def guarded_release(spark, path, published_root: str | None = None, as_of=None, block: bool = False):
    """Build all tables aside, check them, and replace those in ``published_root`` (by default a new folder
    below the shared checkpoint folder) only if no blocking check finds a violation."""
    from ..sources.sink import fresh_folder
    from .warehouse import guarded_release as release

    return release(spark, path, published_root or fresh_folder(spark, "rentroll-published"), as_of, block)


def intake_delivery(spark, path, out_root: str | None = None):
    """Publish the accepted rows of a delivery, quarantine the rejected ones and list what was rejected.

    The tables go to ``out_root``, by default a new folder below the shared checkpoint folder."""
    from ..sources.sink import fresh_folder
    from .intake import intake_delivery as take_in

    return take_in(spark, path, out_root or fresh_folder(spark, "rentroll-intake"))


def publish_dimensions(spark, path, out_root: str | None = None):
    """Publish the property, tenant and vendor dimensions to ``out_root``, by default a new folder below
    the shared checkpoint folder."""
    from ..sources.sink import fresh_folder
    from .warehouse import publish_dimensions as publish

    return publish(_p(spark, path), out_root or fresh_folder(spark, "rentroll-dimensions"))


def build_portfolio_warehouse(spark, path, out_root: str | None = None, as_of=None):
    """Full build into ``out_root``; by default a new folder below the shared checkpoint
    folder of the session."""
    from ..sources.sink import fresh_folder
    from .warehouse import build_portfolio_warehouse as build

    return build(spark, path, out_root or fresh_folder(spark, "rentroll-warehouse"), as_of)
