"""Nightly full build: clean, conform and report, publishing every table layer by layer.

Each layer is written before the next is computed, and later layers read the published
tables, so a lost executor only recomputes from the last published layer and a rerun after
a stop rebuilds everything from the raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import releases
from ..sources.reader import read_sources, validate_source_schemas
from ..sources.sink import publish
from .portfolio import Portfolio
from .release import ReleaseBlocked, release_checks, summarise

CLEAN = [
    "clean_properties", "clean_units", "clean_tenants", "clean_vendors", "clean_leases",
    "clean_charges", "clean_payments", "clean_allocations", "clean_gl_entries", "clean_budgets",
    "clean_work_orders", "clean_status_events",
]
CONFORMED = [
    "conform_charges", "conform_allocations", "conform_work_orders", "conform_status_events",
    "dim_units", "work_order_performance",
]
# In dependency order: a report is published before any report that reads it.
REPORTS = [
    "reconcile_journals", "reconcile_receivables", "reconcile_payments",
    "property_pnl_monthly", "expense_drivers", "collections_monthly", "ledger_drillthrough",
    "peer_performance", "portfolio_contribution", "financial_review_queue",
    "financial_controls", "daily_occupancy", "monthly_occupancy", "renewal_turnover",
    "vacancy_episodes", "expiration_exposure", "occupancy_scenario", "delinquency_aging",
    "leasing_action_queue", "leasing_controls", "maintenance_monthly", "category_monthly",
    "backlog_monthly", "operations_action_queue", "recurring_issues", "cost_decomposition",
    "vendor_scorecard",
]
LAYERS = (("clean", CLEAN), ("conformed", CONFORMED), ("report", REPORTS))

# Large reports read one period at a time are laid out by that period, so a month's (or a
# day's) panel reads only its folder.
PARTITION_BY = {
    "ledger_drillthrough": ["performance_month"],
    "expense_drivers": ["performance_month"],
    "category_monthly": ["month_start_date"],
    "daily_occupancy": ["occupancy_date"],
}

BUILD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def build_tables(spark: SparkSession, source_path: str, out_root: str, as_of=None) -> tuple[Portfolio, list[tuple]]:
    """Publish every table under ``out_root/<layer>/<table>`` and return a portfolio over the published tables
    with (name, layer, row count) of each."""
    p = Portfolio(spark, read_sources(spark, source_path), as_of)
    built = []
    for layer, names in LAYERS:
        for name in names:
            table = publish(
                spark, getattr(p, name), os.path.join(out_root, layer, name), PARTITION_BY.get(name, ())
            )
            # Later tables read the published rows, not the lineage that produced them.
            setattr(p, name, table)
            built.append((name, layer, table.count()))
    return p, built


DIMENSIONS = {
    "dim_properties": ("clean_properties", "property_id", "property_name"),
    "dim_tenants": ("clean_tenants", "tenant_id", "tenant_name"),
    "dim_vendors": ("clean_vendors", "vendor_id", "vendor_name"),
}


def publish_dimensions(p: Portfolio, out_root: str) -> DataFrame:
    """Publish properties, tenants and vendors as ``out_root/<dimension>`` for other tools to join.

    A rerun replaces all three; those no longer active stay. Returns ``dimension, entity_id,
    entity_name``, one row per published row.
    """
    listed = None
    for dimension, (cleaned, key, name) in DIMENSIONS.items():
        table = publish(p.spark, getattr(p, cleaned), os.path.join(out_root, dimension))
        rows = table.select(F.lit(dimension).alias("dimension"), F.col(key).alias("entity_id"), F.col(name).alias("entity_name"))
        listed = rows if listed is None else listed.unionAll(rows)
    return listed


def build_portfolio_warehouse(spark: SparkSession, source_path: str, out_root: str, as_of=None) -> DataFrame:
    """Build and publish every table (full refresh), then check them.

    Returns one row per published table with its layer and row count. The summary of the release checks
    over the published tables is published as ``out_root/release/release_checks``.
    """
    p, built = build_tables(spark, source_path, out_root, as_of)
    checks = summarise(release_checks(p, validate_source_schemas(spark, source_path)))
    publish(spark, checks, os.path.join(out_root, "release", "release_checks"))
    return spark.createDataFrame(built, BUILD_SCHEMA)


def guarded_release(
    spark: SparkSession, source_path: str, published_root: str, as_of=None, block: bool = False
) -> DataFrame:
    """Build all tables beside the published ones and replace those, all at once, only if the checks allow it.

    Readers find the published tables with ``published_portfolio`` or ``releases.published_table``. Returns one row per
    check (see ``release.summarise``). A blocked or stopped release leaves every published table as it
    is; with ``block``, a blocked one ends with ReleaseBlocked. A raw table without a declared column stops the job
    before anything is published.
    """
    version = releases.new_version()
    candidate = os.path.join(published_root, version)
    p, built = build_tables(spark, source_path, candidate, as_of)
    checks = summarise(release_checks(p, validate_source_schemas(spark, source_path)))
    summary = publish(spark, checks, os.path.join(candidate, "release", "release_checks"))
    if summary.where("not is_released").isEmpty():
        tables = [(layer, name, getattr(p, name)) for name, layer, _ in built] + [("release", "release_checks", summary)]
        releases.release(spark, published_root, [
            releases.Entry(layer, name, None, f"{version}/{layer}/{name}", table.schema.json()) for layer, name, table in tables
        ])
    elif block:
        stops = summary.where("is_blocking and violation_count > 0").orderBy("check_name").collect()
        raise ReleaseBlocked("release blocked by: " + ", ".join(r.check_name for r in stops))
    return summary


def published_portfolio(spark: SparkSession, published_root: str, as_of=None) -> Portfolio:
    """A portfolio over the tables of the latest release, all from the same one."""
    p = Portfolio(spark, {}, as_of)
    for entry in releases.published_entries(spark, published_root):
        setattr(p, entry.table_name, releases.read_entries(spark, published_root, [entry]))
    return p
