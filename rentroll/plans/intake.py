"""Taking in a delivery: accepted rows are handed on, rejected ones go to quarantine with a reason."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import clean
from ..sources.reader import read_sources
from ..sources.sink import publish
from .portfolio import Portfolio

# Per raw table: its cleaned form, its normalisation, and why cleaning drops rows that keep all rules of their own.
# Parents come before the tables that refer to them.
TABLES = {
    "rental_properties": ("clean_properties", clean.normalize_properties, None),
    "rental_units": ("clean_units", clean.normalize_units, None),
    "tenants": ("clean_tenants", clean.normalize_tenants, None),
    "service_vendors": ("clean_vendors", clean.normalize_vendors, None),
    "leases": ("clean_leases", clean.normalize_leases, "the lease overlaps an earlier one of its unit"),
    "charges": ("clean_charges", clean.normalize_charges, "the row repeats another one exactly"),
    "payments": ("clean_payments", clean.normalize_payments, None),
    "payment_allocations": (
        "clean_allocations", clean.normalize_allocations,
        "no valid payment and charge of one property and tenant belong to the allocation",
    ),
    "gl_entries": (
        "clean_gl_entries", clean.normalize_gl_entries, "the journal is an adjustment that reports leave out",
    ),
    "budgets": ("clean_budgets", clean.normalize_budgets, None),
    "work_orders": ("clean_work_orders", clean.normalize_work_orders, "the vendor is missing or not valid"),
    "work_order_status_history": (
        "clean_status_events", clean.normalize_status_events,
        "the event belongs to no valid order or precedes its opening",
    ),
}


def rejected_rows(raw: DataFrame, accepted: DataFrame, table: str) -> DataFrame:
    """The raw rows, with all their columns, that ``accepted`` lacks, and the ``reason`` of each.

    Rows that break a rule of their own are told by that rule. The others are matched with the
    accepted rows by their normalised content; of rows alike in it, as many are rejected as
    cleaning dropped.
    """
    _, normalize, dropped = TABLES[table]
    judged = normalize(raw.withColumn("_raw", F.struct(*raw.columns)), "_raw").withColumn(
        "reason", clean.first_fault(table)
    )
    faulty = judged.filter("reason is not null").select("_raw.*", "reason")
    if dropped is None:
        return faulty
    # Half of the digest, as bytes: it is shuffled with every row and still tells all contents apart.
    content = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*accepted.columns)), 256)), 1, 16).alias("_content")
    counts = accepted.select(content).groupBy("_content").agg(F.count(F.lit(1)).alias("_accepted"))
    place = F.row_number().over(Window.partitionBy("_content").orderBy(F.lit(1)))
    surplus = (
        judged.filter("reason is null").select("_raw", content).withColumn("_place", place)
        .join(counts, "_content", "left").filter("_place > coalesce(_accepted, 0)")
    )
    return faulty.unionByName(surplus.select("_raw.*", F.lit(dropped).alias("reason")))


def intake_delivery(spark: SparkSession, source_path: str, out_root: str) -> DataFrame:
    """Split a delivery into accepted and rejected rows and report the ids that lost rows.

    Accepted rows are published cleaned as ``out_root/accepted/<table>``, rejected ones with all
    raw columns and a ``reason`` as ``out_root/quarantine/<table>``. Returns one row per raw table
    and id of which fewer rows were accepted than delivered: ``table_name, row_id, delivered_rows,
    accepted_rows, reason``; different reasons of one id are joined by semicolons.
    """
    raw = read_sources(spark, source_path)
    p = Portfolio(spark, raw)
    report = None
    for table, (cleaned, _, _) in TABLES.items():
        accepted = publish(spark, getattr(p, cleaned), os.path.join(out_root, "accepted", table))
        # Later tables are checked against the published parents.
        setattr(p, cleaned, accepted)
        rejected = publish(
            spark, rejected_rows(raw[table], accepted, table), os.path.join(out_root, "quarantine", table)
        )
        row_id = F.col(raw[table].columns[0]).alias("row_id")
        none = F.lit(None).cast("string").alias("reason")
        seen = (
            raw[table].select(row_id, F.lit(1).alias("d"), F.lit(0).alias("a"), none)
            .unionAll(accepted.select(row_id, F.lit(0), F.lit(1), none))
            .unionAll(rejected.select(row_id, F.lit(0), F.lit(0), "reason"))
        )
        short = (
            seen.groupBy("row_id")
            .agg(
                F.sum("d").alias("delivered_rows"),
                F.sum("a").alias("accepted_rows"),
                F.concat_ws("; ", F.array_sort(F.collect_set("reason"))).alias("reason"),
            )
            .filter("accepted_rows < delivered_rows")
            .select(F.lit(table).alias("table_name"), "row_id", "delivered_rows", "accepted_rows", "reason")
        )
        report = short if report is None else report.unionAll(short)
    return report
