"""Wiring of the operators for one delivery and one reporting date.

``Portfolio`` reads the raw tables once (typed and schema-checked) and exposes every cleaned,
conformed and report DataFrame as a lazily built attribute: a logical plan that Catalyst
optimises when a caller writes or collects it. Nothing is cached, so every job reads the
delivery as it is; the warehouse build publishes intermediates and reads them back.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import AsOf
from ..operators import calendar, clean, conform, financial, leasing, maintenance, reconcile
from ..sources.reader import LazySources, read_sources
from ..sources.sink import fresh_folder, publish

# Columns of the largest intermediates that stay out when these are shared between reports. Only account statements,
# which read the allocations once and unshared, need more.
UNREAD = {
    "conform_charges": ("source_system", "source_record_id"),
    "conform_allocations": ("payment_allocation_id", "unit_id", "lease_id", *clean.PROVENANCE),
}


class Portfolio:
    def __init__(
        self,
        spark: SparkSession,
        raw: Mapping[str, DataFrame],
        as_of: AsOf | str | None = None,
        excluded_journals=None,
    ):
        self.spark = spark
        self.raw = raw
        self.t = AsOf.of(as_of)
        self.excluded_journals = excluded_journals

    @classmethod
    def from_path(cls, spark: SparkSession, path: str, as_of=None, lazy: bool = True, **kw) -> "Portfolio":
        """A portfolio over the delivery at ``path``; with ``lazy`` only the tables a report
        reads are opened (and schema-checked)."""
        raw = LazySources(spark, path) if lazy else read_sources(spark, path)
        return cls(spark, raw, as_of, **kw)

    def share(self, *names: str) -> "Portfolio":
        """Work out the named intermediates now, once, for a report that reads them several times.

        They are written below the shared checkpoint folder and read back, so later steps scan only the columns they
        need and a lost executor does not set the job back to the raw tables. Columns that no report reads are left out.
        """
        for name in names:
            read = getattr(self, name).drop(*UNREAD.get(name, ()))
            setattr(self, name, publish(self.spark, read, fresh_folder(self.spark, f"rentroll-{name}")))
        return self

    # Cleaning ------------------------------------------------------------------------
    @cached_property
    def clean_properties(self) -> DataFrame:
        return clean.clean_properties(self.raw["rental_properties"])

    @cached_property
    def clean_units(self) -> DataFrame:
        return clean.clean_units(self.raw["rental_units"])

    @cached_property
    def clean_tenants(self) -> DataFrame:
        return clean.clean_tenants(self.raw["tenants"])

    @cached_property
    def clean_vendors(self) -> DataFrame:
        return clean.clean_vendors(self.raw["service_vendors"])

    @cached_property
    def clean_leases(self) -> DataFrame:
        return clean.clean_leases(self.raw["leases"])

    @cached_property
    def clean_charges(self) -> DataFrame:
        return clean.clean_charges(self.raw["charges"])

    def _charges_for_join(self, *keys: str) -> DataFrame:
        """The clean charges, published or else laid out for a join on these keys."""
        published = self.__dict__.get("clean_charges")
        return clean.clean_charges(self.raw["charges"], *keys) if published is None else published

    @cached_property
    def clean_payments(self) -> DataFrame:
        return clean.clean_payments(self.raw["payments"])

    @cached_property
    def clean_allocations(self) -> DataFrame:
        return clean.clean_allocations(
            self.raw["payment_allocations"], self.clean_payments,
            self._charges_for_join("charge_id", "property_id", "tenant_id"),
        )

    @cached_property
    def clean_gl_entries(self) -> DataFrame:
        return clean.clean_gl_entries(self.raw["gl_entries"], self.excluded_journals)

    @cached_property
    def clean_budgets(self) -> DataFrame:
        return clean.clean_budgets(self.raw["budgets"])

    @cached_property
    def clean_work_orders(self) -> DataFrame:
        return clean.clean_work_orders(self.raw["work_orders"], self.clean_vendors)

    @cached_property
    def clean_status_events(self) -> DataFrame:
        return clean.clean_status_events(
            self.raw["work_order_status_history"], self.clean_work_orders
        )

    # Conformed -----------------------------------------------------------------------
    @cached_property
    def conform_charges(self) -> DataFrame:
        return conform.conform_charges(
            self._charges_for_join("lease_id", "tenant_id", "unit_id"), self.clean_leases
        )

    @cached_property
    def conform_allocations(self) -> DataFrame:
        return conform.conform_allocations(
            self.clean_allocations, self.clean_payments, self.conform_charges
        )

    @cached_property
    def conform_work_orders(self) -> DataFrame:
        return conform.conform_work_orders(self.clean_work_orders)

    @cached_property
    def conform_status_events(self) -> DataFrame:
        return conform.conform_status_events(self.clean_status_events, self.conform_work_orders)

    @cached_property
    def dim_units(self) -> DataFrame:
        return conform.dim_units(self.clean_units, self.clean_properties)

    @cached_property
    def dim_sla_policy(self) -> DataFrame:
        return conform.dim_sla_policy(self.spark, self.t)

    # Reconciliations -----------------------------------------------------------------
    @cached_property
    def reconcile_journals(self) -> DataFrame:
        return reconcile.reconcile_journals(self.clean_gl_entries)

    @cached_property
    def reconcile_receivables(self) -> DataFrame:
        return reconcile.reconcile_receivables(
            self.conform_charges, self.conform_allocations, self.t
        )

    @cached_property
    def tenant_statement(self) -> DataFrame:
        return reconcile.tenant_statement(self.conform_charges, self.conform_allocations, self.t)

    @cached_property
    def reconcile_payments(self) -> DataFrame:
        return reconcile.reconcile_payments(self.clean_payments, self.conform_allocations, self.t)

    @cached_property
    def apply_open_cash(self) -> DataFrame:
        return reconcile.apply_open_cash(self.reconcile_payments, self.delinquency_aging)

    # Financial -----------------------------------------------------------------------
    @cached_property
    def property_pnl_monthly(self) -> DataFrame:
        return financial.property_pnl_monthly(
            self.clean_gl_entries, self.clean_budgets, self.clean_properties, self.t
        )

    @cached_property
    def portfolio_rollup(self) -> DataFrame:
        return financial.portfolio_rollup(self.clean_gl_entries, self.clean_budgets, self.clean_properties, self.t)

    @cached_property
    def trace_control_breaks(self) -> DataFrame:
        return financial.trace_control_breaks(self.clean_gl_entries, self.clean_payments, self.conform_charges, self.t)

    @cached_property
    def expense_drivers(self) -> DataFrame:
        return financial.expense_drivers(
            self.clean_gl_entries, self.clean_budgets, self.clean_properties, self.t
        )

    @cached_property
    def collections_monthly(self) -> DataFrame:
        return financial.collections_monthly(
            self.conform_charges, self.conform_allocations, self.clean_properties, self.t
        )

    @cached_property
    def peer_performance(self) -> DataFrame:
        return financial.peer_performance(self.property_pnl_monthly)

    @cached_property
    def portfolio_contribution(self) -> DataFrame:
        return financial.portfolio_contribution(self.property_pnl_monthly)

    @cached_property
    def financial_review_queue(self) -> DataFrame:
        return financial.financial_review_queue(
            self.property_pnl_monthly,
            self.collections_monthly,
            self.peer_performance,
            self.portfolio_contribution,
        )

    @cached_property
    def ledger_drillthrough(self) -> DataFrame:
        return financial.ledger_drillthrough(self.clean_gl_entries, self.clean_properties, self.t)

    @cached_property
    def financial_controls(self) -> DataFrame:
        return financial.financial_controls(
            self.reconcile_journals,
            self.reconcile_receivables,
            self.reconcile_payments,
            self.clean_gl_entries,
            self.clean_payments,
            self.conform_charges,
            self.property_pnl_monthly,
            self.collections_monthly,
            self.t,
        )

    # Leasing -------------------------------------------------------------------------
    @cached_property
    def daily_occupancy(self) -> DataFrame:
        return leasing.daily_occupancy(
            self.clean_properties, self.dim_units, self.clean_leases, self.t
        )

    @cached_property
    def rent_roll(self) -> DataFrame:
        return leasing.rent_roll(
            self.clean_properties, self.dim_units, self.clean_leases, self.clean_tenants,
            self.reconcile_receivables, self.t,
        )

    @cached_property
    def monthly_occupancy(self) -> DataFrame:
        return leasing.monthly_occupancy(self.daily_occupancy)

    @cached_property
    def renewal_turnover(self) -> DataFrame:
        return leasing.renewal_turnover(self.clean_leases, self.clean_properties, self.t)

    @cached_property
    def vacancy_episodes(self) -> DataFrame:
        return leasing.vacancy_episodes(self.clean_leases, self.clean_properties, self.t)

    @cached_property
    def vacancy_duration_curve(self) -> DataFrame:
        return leasing.vacancy_duration_curve(
            self.vacancy_episodes, self.clean_leases, self.clean_properties, self.dim_units, self.t
        )

    @cached_property
    def potential_rent_to_cash(self) -> DataFrame:
        return leasing.potential_rent_to_cash(
            self.clean_properties, self.dim_units, self.clean_leases, self.collections_monthly, self.t
        )

    @cached_property
    def portfolio_calendar(self) -> DataFrame:
        return calendar.portfolio_calendar(
            self.clean_leases, self.conform_charges, self.clean_payments, self.clean_work_orders, self.t
        )

    @cached_property
    def expiration_exposure(self) -> DataFrame:
        return leasing.expiration_exposure(
            self.clean_leases, self.dim_units, self.clean_properties, self.clean_tenants, self.t
        )

    @cached_property
    def occupancy_scenario(self) -> DataFrame:
        return leasing.occupancy_scenario(
            self.dim_units,
            self.clean_properties,
            self.clean_leases,
            self.renewal_turnover,
            self.vacancy_episodes,
            self.expiration_exposure,
            self.t,
        )

    @cached_property
    def delinquency_aging(self) -> DataFrame:
        return leasing.delinquency_aging(
            self.conform_charges,
            self.conform_allocations,
            self.dim_units,
            self.clean_properties,
            self.clean_tenants,
            self.t,
        )

    @cached_property
    def delinquency_migration(self) -> DataFrame:
        return leasing.delinquency_migration(
            self.conform_charges, self.conform_allocations, self.dim_units, self.clean_properties,
            self.clean_tenants, self.t,
        )

    @cached_property
    def resident_stays(self) -> DataFrame:
        return leasing.resident_stays(self.clean_leases)

    @cached_property
    def leasing_action_queue(self) -> DataFrame:
        return leasing.leasing_action_queue(self.expiration_exposure, self.delinquency_aging, self.t)

    @cached_property
    def leasing_controls(self) -> DataFrame:
        return leasing.leasing_controls(self.reconcile_receivables, self.clean_leases, self.t)

    # Maintenance ---------------------------------------------------------------------
    @cached_property
    def work_order_performance(self) -> DataFrame:
        return maintenance.work_order_performance(
            self.conform_work_orders,
            self.conform_status_events,
            self.clean_properties,
            self.dim_units,
            self.clean_vendors,
            self.dim_sla_policy,
            self.t,
        )

    @cached_property
    def maintenance_monthly(self) -> DataFrame:
        return maintenance.maintenance_monthly(
            self.work_order_performance, self.dim_units, self.clean_properties, self.t
        )

    @cached_property
    def category_monthly(self) -> DataFrame:
        return maintenance.category_monthly(self.work_order_performance, self.maintenance_monthly)

    @cached_property
    def backlog_monthly(self) -> DataFrame:
        return maintenance.backlog_monthly(
            self.conform_work_orders,
            self.conform_status_events,
            self.dim_sla_policy,
            self.maintenance_monthly,
            self.t,
        )

    @cached_property
    def operations_action_queue(self) -> DataFrame:
        return maintenance.operations_action_queue(self.work_order_performance)

    @cached_property
    def recurring_issues(self) -> DataFrame:
        return maintenance.recurring_issues(
            self.work_order_performance, self.conform_status_events
        )

    @cached_property
    def cost_decomposition(self) -> DataFrame:
        return maintenance.cost_decomposition(self.work_order_performance, self.maintenance_monthly)

    @cached_property
    def repair_time_percentiles(self) -> DataFrame:
        return maintenance.repair_time_percentiles(self.work_order_performance, self.dim_sla_policy, self.t)

    @cached_property
    def vendor_scorecard(self) -> DataFrame:
        return maintenance.vendor_scorecard(self.work_order_performance)
