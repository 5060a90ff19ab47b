"""Conformed facts and dimensions shared by every report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import AsOf
from ..functions.numeric import money
from .clean import PROVENANCE

CONFORMED_CHARGE_COLUMNS = [
    "charge_id", "property_id", "unit_id", "lease_id", "tenant_id", "charge_date", "due_date",
    "charge_type", "charge_amount", "approved_credit_amount", "writeoff_amount",
    "net_charge_amount", "posted_at", *PROVENANCE,
]


def conform_charges(charges: DataFrame, leases: DataFrame) -> DataFrame:
    """Charges tied to a lease on lease, tenant and unit, with write-off and net amounts.

    Property-level charges carry no lease and drop out here. A write-off contributes its
    absolute amount as ``writeoff_amount`` and nets to 0; other charges net to
    amount - approved credit.
    """
    keys = ["lease_id", "tenant_id", "unit_id"]
    is_writeoff = F.col("charge_type") == "writeoff"
    return (
        charges.join(leases.select(*keys), keys)
        .withColumn(
            "writeoff_amount",
            money(F.when(is_writeoff, F.abs("charge_amount")).otherwise(F.lit(0))),
        )
        .withColumn(
            "net_charge_amount",
            money(
                F.when(is_writeoff, F.lit(0)).otherwise(
                    F.col("charge_amount") - F.col("approved_credit_amount")
                )
            ),
        )
        .select(*CONFORMED_CHARGE_COLUMNS)
    )


CONFORMED_ALLOCATION_COLUMNS = [
    "payment_allocation_id", "payment_id", "charge_id", "property_id", "unit_id", "lease_id",
    "tenant_id", "allocated_amount", "allocation_date", *PROVENANCE,
]


def conform_allocations(
    allocations: DataFrame, payments: DataFrame, charges: DataFrame
) -> DataFrame:
    """Allocations to conformed charges whose payment shares the charge's property and
    tenant; the charge's property, unit, lease and tenant are carried along."""
    chg = charges.select("charge_id", "property_id", "unit_id", "lease_id", "tenant_id")
    pay = payments.select("payment_id", "property_id", "tenant_id")
    return (
        allocations.join(chg, "charge_id")
        .join(pay, ["payment_id", "property_id", "tenant_id"])
        .select(*CONFORMED_ALLOCATION_COLUMNS)
    )


def allocation_totals(allocations: DataFrame, as_of: AsOf) -> DataFrame:
    """Per charge: allocations dated on or before the reporting date, summed and counted.

    Shared by receivables, collections, ageing and the over-allocation check, so the
    allocation table is aggregated (map-side first) before it meets the charges.
    """
    return (
        allocations.filter(F.col("allocation_date") <= as_of.as_of_col)
        .groupBy("charge_id")
        .agg(
            money(F.sum("allocated_amount")).alias("allocated_amount"),
            F.count(F.lit(1)).alias("allocation_count"),
        )
    )


def conform_work_orders(work_orders: DataFrame) -> DataFrame:
    """Work orders with total_cost = labor + material + vendor cost."""
    cols = [c for c in work_orders.columns if c not in PROVENANCE]
    return work_orders.select(
        *cols,
        money(F.col("labor_cost") + F.col("material_cost") + F.col("vendor_cost")).alias(
            "total_cost"
        ),
        *PROVENANCE,
    )


def conform_status_events(events: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Status events with the property and unit of their order."""
    orders = work_orders.select("work_order_id", "property_id", "unit_id")
    return events.join(orders, "work_order_id").select(
        "status_event_id", "work_order_id", "property_id", "unit_id", "work_order_status",
        "event_at", "event_sequence", *PROVENANCE,
    )


def dim_units(units: DataFrame, properties: DataFrame) -> DataFrame:
    """Valid units of valid properties, with no date filter."""
    return units.join(properties.select("property_id"), "property_id", "left_semi").select(
        *units.columns
    )


# Service-level targets per priority, in hours: (priority, response, resolution).
SLA_TARGETS = [
    ("emergency", 1, 8),
    ("high", 4, 24),
    ("normal", 24, 72),
    ("low", 48, 120),
]
SLA_POLICY_VERSION = "OPS-SLA-2023-01"

SLA_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.StringType(), False),
        T.StructField("response_target_hours", T.IntegerType(), False),
        T.StructField("resolution_target_hours", T.IntegerType(), False),
        T.StructField("policy_version", T.StringType(), False),
        T.StructField("effective_from", T.DateType(), False),
        T.StructField("effective_to", T.DateType(), True),
    ]
)


def dim_sla_policy(spark: SparkSession, as_of: AsOf | None = None) -> DataFrame:
    """Service-level policy per priority, effective from the history start, open-ended."""
    t = AsOf.of(as_of)
    rows = [(p, r, s, SLA_POLICY_VERSION, t.history_start, None) for p, r, s in SLA_TARGETS]
    return spark.createDataFrame(rows, SLA_SCHEMA)


def dim_rent_benchmarks(benchmarks: DataFrame) -> DataFrame:
    """Rent benchmarks, one row per market, fiscal year and bedrooms, keyed by the three
    joined by '|'. Of rows that repeat a key, the one loaded last stays, then the smallest record id."""
    keys = ["market_id", "fiscal_year", "bedrooms"]
    latest = Window.partitionBy(*keys).orderBy(F.desc("source_loaded_at"), "source_record_id")
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("benchmark_key")
    rest = [c for c in benchmarks.columns if c not in keys]
    return benchmarks.withColumn("_place", F.row_number().over(latest)).filter("_place = 1").select(key, *keys, *rest)
