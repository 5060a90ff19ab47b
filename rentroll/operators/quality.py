"""Data-quality checks. Each returns its violating rows; an empty result is a pass.

Raw-table checks read each table once (all columns of a table in one aggregate), key checks
are group-bys or anti joins, and cross-report assertions aggregate before they join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import AsOf
from ..functions.numeric import money
from ..sources.schemas import KEY_COLUMNS, REQUIRED_COLUMNS, SCHEMAS
from .conform import allocation_totals
from .reconcile import TOLERANCE


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long_form(df: DataFrame, table: str, values: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregate row -> one row per column name."""
    pairs = F.array(*[F.struct(F.lit(k).alias("column_name"), v.alias(value_name)) for k, v in values.items()])
    return df.agg(pairs.alias("_p")).select(
        F.lit(table).alias("table_name"), F.inline("_p")
    )


def check_not_null(
    raw: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Required raw columns holding NULLs, with their NULL counts."""
    parts = [
        _long_form(df, name, {c: F.count_if(F.col(c).isNull()) for c in required[name]}, "null_count")
        for name, df in raw.items()
        if name in required
    ]
    return _union(parts).filter(F.col("null_count") > 0)


def check_at_least_one(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw columns with no value at all (or tables with no rows)."""
    parts = [
        _long_form(df, name, {c: F.count(F.col(c)) for c in df.columns}, "_values")
        for name, df in raw.items()
    ]
    return _union(parts).filter(F.col("_values") == 0).select("table_name", "column_name")


def check_unique(raw: Mapping[str, DataFrame], keys: Mapping[str, str] = KEY_COLUMNS) -> DataFrame:
    """Identifiers occurring on more than one row (exact comparison, NULLs ignored)."""
    parts = [
        df.filter(F.col(keys[name]).isNotNull())
        .groupBy(F.col(keys[name]).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "occurrences")
        for name, df in raw.items()
        if name in keys
    ]
    return _union(parts)


# Allowed code values per raw (table, column), compared after trimming and case folding.
ACCEPTED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("rental_properties", "property_class"): ("A", "B"),
    ("leases", "outcome"): ("renewed", "turned_over", "pending"),
    ("charges", "charge_type"): ("rent", "other_income", "writeoff"),
    ("payments", "status"): ("posted",),
    ("gl_entries", "account_type"): ("asset", "revenue", "expense"),
    ("budgets", "account_type"): ("asset", "revenue", "expense"),
    ("work_orders", "status"): ("open", "closed"),
    ("work_orders", "priority"): ("low", "normal", "high", "emergency"),
    ("work_orders", "category"): ("hvac", "plumbing", "electrical", "general", "appliance"),
    ("work_orders", "maintenance_type"): ("reactive", "preventive"),
    ("work_order_status_history", "status"): ("opened", "in_progress", "closed", "reopened"),
}
UPPER_CASE_CODES = {("rental_properties", "property_class")}


def check_accepted_values(
    raw: Mapping[str, DataFrame],
    accepted: Mapping[tuple[str, str], Sequence[str]] = ACCEPTED_VALUES,
) -> DataFrame:
    """Normalised code values outside their allowed sets, with row counts."""
    parts = []
    for (table, column), allowed in accepted.items():
        if table not in raw:
            continue
        fold = F.upper if (table, column) in UPPER_CASE_CODES else F.lower
        value = fold(F.trim(F.col(column)))
        parts.append(
            raw[table]
            .select(value.alias("value"))
            .filter(F.col("value").isNotNull() & ~F.col("value").isin(list(allowed)))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
        )
    return _union(parts)


# (child table, child column, parent table, parent key) links checked on the raw tables.
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("rental_units", "property_id", "rental_properties", "property_id"),
    ("leases", "unit_id", "rental_units", "unit_id"),
    ("leases", "tenant_id", "tenants", "tenant_id"),
    ("charges", "lease_id", "leases", "lease_id"),
    ("payment_allocations", "payment_id", "payments", "payment_id"),
    ("payment_allocations", "charge_id", "charges", "charge_id"),
    ("work_orders", "vendor_id", "service_vendors", "vendor_id"),
    ("work_order_status_history", "work_order_id", "work_orders", "work_order_id"),
)


def check_relationship(
    raw: Mapping[str, DataFrame], links: Sequence[tuple[str, str, str, str]] = RELATIONSHIPS
) -> DataFrame:
    """Non-NULL reference values with no parent row, counted per value."""
    parts = []
    for child, col, parent, key in links:
        keys = raw[parent].select(F.col(key).alias("key_value")).filter(F.col("key_value").isNotNull())
        parts.append(
            raw[child]
            .select(F.col(col).alias("key_value"))
            .filter(F.col("key_value").isNotNull())
            .join(keys, "key_value", "left_anti")
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("orphan_rows"))
            .select(F.lit(f"{child}.{col}").alias("child"), "key_value", "orphan_rows")
        )
    return _union(parts)


def check_range(collections: DataFrame, daily: DataFrame) -> DataFrame:
    """Collection rates outside [0, 1] and occupancy percentages outside [0, 100]."""
    rate = F.col("collection_rate")
    occ = F.col("physical_occupancy_pct")
    a = collections.filter(rate.isNotNull() & ~rate.between(0, 1)).select(
        F.lit("collections_monthly").alias("report"), "property_id",
        F.col("performance_month").alias("period"), rate.cast("double").alias("value"),
    )
    b = daily.filter(occ.isNotNull() & ~occ.between(0, 100)).select(
        F.lit("daily_occupancy").alias("report"), "property_id",
        F.col("occupancy_date").alias("period"), occ.cast("double").alias("value"),
    )
    return a.unionByName(b)


def _key_text(*cols: str) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _violations(df: DataFrame, report: str, keys: Sequence[str], checks: dict[str, Column]) -> DataFrame:
    flagged = F.array(*[F.when(~cond, F.lit(name)) for name, cond in checks.items()])
    return df.select(
        F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("invariant"),
        F.lit(report).alias("report"),
        _key_text(*keys).alias("row_key"),
    )


def check_expression(daily: DataFrame, monthly: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows where a report's arithmetic invariant is false (NULL results are not reported)."""
    c = F.col
    occ = _violations(
        daily, "daily_occupancy", ["property_id", "occupancy_date"],
        {
            "occupied_plus_vacant_equals_active": c("occupied_units") + c("vacant_units") == c("active_rentable_units"),
            "occupied_within_active": c("occupied_units") <= c("active_rentable_units"),
        },
    )
    mon = _violations(
        monthly, "maintenance_monthly", ["property_id", "month_start_date"],
        {
            "reactive_plus_preventive_equals_orders": c("reactive_count") + c("preventive_count") == c("work_order_count"),
            "response_met_within_eligible": c("response_sla_met_count") <= c("response_sla_eligible_count"),
            "resolution_met_within_eligible": c("resolution_sla_met_count") <= c("resolution_sla_eligible_count"),
        },
    )
    cost = _violations(
        orders, "conform_work_orders", ["work_order_id"],
        {"total_cost_is_sum_of_parts": c("total_cost") == c("labor_cost") + c("material_cost") + c("vendor_cost")},
    )
    return occ.unionByName(mon).unionByName(cost)


def check_exclusive_ranges(leases: DataFrame) -> DataFrame:
    """Leases whose next lease of the unit starts on or before their end."""
    w = Window.partitionBy("unit_id", F.when(F.col("unit_id").isNull(), F.col("lease_id"))).orderBy(
        "lease_start_date", "lease_id"
    )
    nxt = leases.select(
        "unit_id", "lease_id", "lease_end_date",
        F.lead("lease_id").over(w).alias("next_lease_id"),
        F.lead("lease_start_date").over(w).alias("next_start_date"),
    )
    return nxt.filter(F.col("next_start_date") <= F.col("lease_end_date"))


def check_overallocated_charges(charges: DataFrame, allocations: DataFrame, as_of: AsOf | None = None) -> DataFrame:
    """Conformed charges whose allocations dated by the date exceed their net amount."""
    t = AsOf.of(as_of)
    totals = allocation_totals(allocations, t)
    return charges.join(totals, "charge_id").filter(
        F.col("allocated_amount") > F.col("net_charge_amount")
    ).select("charge_id", "net_charge_amount", "allocated_amount")


def check_review_queue(pnl: DataFrame, queue: DataFrame) -> DataFrame:
    """One row when the queue is not on the latest month, not one row per property, or its
    ranks are not 1..n."""
    latest = pnl.select(F.max("performance_month")).scalar()
    count = pnl.select(F.countDistinct("property_id")).scalar()
    actual = queue.agg(
        F.min("performance_month").alias("min_month"),
        F.max("performance_month").alias("max_month"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("property_id").alias("queue_property_count"),
        F.min("review_rank").alias("min_rank"),
        F.max("review_rank").alias("max_rank"),
    ).select(
        latest.alias("latest_month"), count.cast("long").alias("property_count"), "min_month",
        "max_month", "row_count", "queue_property_count", F.col("min_rank").cast("int").alias("min_rank"),
        F.col("max_rank").cast("int").alias("max_rank"),
    )
    c = F.col
    bad = (
        ~c("min_month").eqNullSafe(c("latest_month"))
        | ~c("max_month").eqNullSafe(c("latest_month"))
        | (c("queue_property_count") != c("property_count"))
        | (c("row_count") != c("property_count"))
        | ~c("min_rank").eqNullSafe(F.lit(1))
        | ~c("max_rank").cast("long").eqNullSafe(c("property_count"))
    )
    return actual.filter(bad)


def check_contribution(contribution: DataFrame) -> DataFrame:
    """Months whose property NOI misses the portfolio total or whose shares miss one."""
    per_month = contribution.groupBy("performance_month").agg(
        money(F.sum("noi")).alias("property_noi"),
        money(F.max("portfolio_noi")).alias("portfolio_noi"),
        F.sum("noi_portfolio_contribution").cast("decimal(18,6)").alias("contribution_total"),
    )
    return per_month.filter(
        (F.abs(F.col("property_noi") - F.col("portfolio_noi")) > TOLERANCE)
        | (F.abs(F.col("contribution_total") - 1) > 0.0001)
    )


def check_delinquency_ties(aging: DataFrame, receivables: DataFrame) -> DataFrame:
    """Leases whose aged balance differs from the positive reconciled receivable."""
    keys = ["property_id", "tenant_id", "lease_id"]
    mart = aging.groupBy(*keys).agg(F.sum("outstanding_balance").alias("_m"))
    rec = receivables.groupBy(*keys).agg(F.sum("ending_ar_balance").alias("_r"))
    j = mart.join(rec, keys, "full").select(
        *keys,
        money(F.coalesce("_m", F.lit(0))).alias("mart_balance"),
        money(F.coalesce("_r", F.lit(0))).alias("reconciled_balance"),
    )
    return j.filter(
        F.abs(F.col("mart_balance") - F.greatest(F.col("reconciled_balance"), F.lit(0))) > TOLERANCE
    )


# A planted cluster of unmitigated expirations at the largest property, due by a date.
EXPIRATION_CLUSTER_PROPERTY = "PRP-000-0000"
EXPIRATION_CLUSTER_BY = dt.date(2026, 9, 30)
EXPIRATION_CLUSTER_SIZE = 40


def check_expiration_cluster(
    exposure: DataFrame,
    property_id: str = EXPIRATION_CLUSTER_PROPERTY,
    by: dt.date = EXPIRATION_CLUSTER_BY,
    n: int = EXPIRATION_CLUSTER_SIZE,
) -> DataFrame:
    """One row when the property has fewer than ``n`` unmitigated expirations by ``by``."""
    count = exposure.filter(
        (F.col("property_id") == property_id)
        & (F.col("mitigation_status") == "unmitigated")
        & (F.col("expiration_date") <= F.lit(by))
    ).agg(F.count(F.lit(1)).alias("_n"))
    return count.filter(F.col("_n") < n).select(F.lit(1).alias("planted_scenario_missing"))


def check_backlog_ties(backlog: DataFrame, queue: DataFrame, as_of: AsOf | None = None) -> DataFrame:
    """Properties whose backlog in the reporting month differs from the open-order queue."""
    t = AsOf.of(as_of)
    last = backlog.filter(F.col("month_start_date") == t.as_of_month_col).select("property_id", "backlog_count")
    counts = queue.groupBy("property_id").agg(F.count(F.lit(1)).alias("_q"))
    return (
        last.join(counts, "property_id", "left")
        .select("property_id", "backlog_count", F.coalesce("_q", F.lit(0)).cast("long").alias("queue_count"))
        .filter(F.col("backlog_count") != F.col("queue_count"))
    )


def check_event_resolution(events: DataFrame, performance: DataFrame, as_of: AsOf | None = None) -> DataFrame:
    """Orders whose status or close time disagrees with the event log at the cutoff."""
    t = AsOf.of(as_of)
    st = F.col("work_order_status")
    expected = (
        events.filter(F.col("event_at") <= t.cutoff_col)
        .groupBy("work_order_id")
        .agg(
            F.max(F.struct("event_sequence", "event_at", "status_event_id", "work_order_status")).alias("_last"),
            F.max(F.when(st == "closed", F.col("event_at"))).alias("_closed"),
        )
        .select("work_order_id", F.col("_last.work_order_status").alias("_status"), "_closed")
    )
    j = performance.select("work_order_id", "latest_status", "valid_closed_at").join(expected, "work_order_id")
    c = F.col
    closed = c("_status") == "closed"
    bad = (
        ~c("latest_status").eqNullSafe(c("_status"))
        | (closed & ~c("valid_closed_at").eqNullSafe(c("_closed")))
        | (~closed & c("valid_closed_at").isNotNull())
    )
    return j.filter(F.coalesce(bad, F.lit(True))).select("work_order_id")


def audit_raw_ledgers(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Six audits of the raw delivery, one row each with its violation count."""
    props = raw["rental_properties"].select("property_id").distinct()
    units = raw["rental_units"].select("unit_id").distinct()
    tenants = raw["tenants"].select("tenant_id").distinct()
    payments = raw["payments"]
    charges = raw["charges"]
    gl = raw["gl_entries"]

    orphan_units = raw["rental_units"].join(props, "property_id", "left_anti").agg(
        F.count(F.lit(1)).alias("violation_count")
    )
    leases = raw["leases"].select("lease_id", "unit_id", "tenant_id")
    orphan_leases = (
        leases.join(units.withColumn("_u", F.lit(1)), "unit_id", "left")
        .join(tenants.withColumn("_t", F.lit(1)), "tenant_id", "left")
        .agg(F.count_if(F.col("_u").isNull() | F.col("_t").isNull()).alias("violation_count"))
    )
    allocs = raw["payment_allocations"].select("payment_allocation_id", "payment_id", "charge_id")
    orphan_allocs = (
        allocs.join(payments.select("payment_id").distinct().withColumn("_p", F.lit(1)), "payment_id", "left")
        .join(charges.select("charge_id").distinct().withColumn("_c", F.lit(1)), "charge_id", "left")
        .agg(F.count_if(F.col("_p").isNull() | F.col("_c").isNull()).alias("violation_count"))
    )
    unbalanced = (
        gl.groupBy("journal_id")
        .agg(F.sum("debit_amount").alias("_d"), F.sum("credit_amount").alias("_c"))
        .agg(F.count_if(~F.col("_d").eqNullSafe(F.col("_c"))).alias("violation_count"))
    )
    code = F.upper(F.trim(F.col("account_code")))
    billed = (
        charges.groupBy("charge_id")
        .agg(F.max(F.col("amount") - F.col("approved_credit_amount")).alias("_net"))
        .agg(F.coalesce(F.sum("_net"), F.lit(0)))
        .scalar()
    )
    revenue = gl.filter(code.isin("REV_RENT", "REV_OTHER")).agg(
        F.coalesce(F.sum("credit_amount"), F.lit(0)).alias("_rev")
    )
    revenue_vs_billing = revenue.select(
        F.when(F.col("_rev") != billed, 1).otherwise(0).cast("long").alias("violation_count")
    )
    posted = (
        payments.filter(F.lower(F.trim(F.col("status"))) == "posted")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)))
        .scalar()
    )
    cash = gl.filter(code == "ASSET_CASH").agg(F.coalesce(F.sum("debit_amount"), F.lit(0)).alias("_cash"))
    cash_vs_payments = cash.select(
        F.when(F.col("_cash") != posted, 1).otherwise(0).cast("long").alias("violation_count")
    )
    audits = [
        ("orphan_units", orphan_units), ("orphan_leases", orphan_leases),
        ("orphan_allocations", orphan_allocs), ("unbalanced_journals", unbalanced),
        ("revenue_vs_billing", revenue_vs_billing), ("cash_vs_payments", cash_vs_payments),
    ]
    return _union(
        [df.select(F.lit(name).alias("audit_id"), F.col("violation_count").cast("long")) for name, df in audits]
    )


DIFF_SCHEMA = T.StructType(
    [
        T.StructField("diff_kind", T.StringType()),
        T.StructField("key_text", T.StringType()),
        T.StructField("column_name", T.StringType()),
    ]
)


def diff_tables(
    spark: SparkSession, a: DataFrame, b: DataFrame, keys: Sequence[str], tol: float = 1e-9
) -> DataFrame:
    """Every schema, row and value difference between two results of the same report.

    Doubles differ when their absolute gap exceeds ``tol``; other types when not equal
    (NULL equals NULL). Rows are matched by a full outer join on ``keys``.
    """
    ta = {f.name: f.dataType for f in a.schema.fields}
    tb = {f.name: f.dataType for f in b.schema.fields}
    schema_rows = [
        ("schema", None, c)
        for c in sorted(set(ta) | set(tb))
        if c not in ta or c not in tb or ta[c] != tb[c]
    ]
    compared = [c for c in ta if c in tb and ta[c] == tb[c] and c not in keys]
    # Both sides get their own column names, so results sharing a lineage join cleanly.
    sa = a.select(*[F.col(c).alias(f"a__{c}") for c in keys + compared], F.lit(True).alias("_in_a"))
    sb = b.select(*[F.col(c).alias(f"b__{c}") for c in keys + compared], F.lit(True).alias("_in_b"))
    cond = [F.col(f"a__{k}").eqNullSafe(F.col(f"b__{k}")) for k in keys]
    j = sa.join(sb, cond, "full").select(
        *[F.coalesce(F.col(f"a__{k}"), F.col(f"b__{k}")).alias(k) for k in keys],
        *[F.col(f"a__{c}") for c in compared], *[F.col(f"b__{c}") for c in compared],
        "_in_a", "_in_b",
    )
    key_text = _key_text(*keys)
    flags = []
    for c in compared:
        x, y = F.col(f"a__{c}"), F.col(f"b__{c}")
        if isinstance(ta[c], (T.DoubleType, T.FloatType)):
            differs = F.when(x.isNull() & y.isNull(), False).when(x.isNull() | y.isNull(), True).otherwise(
                F.abs(x - y) > tol
            )
        else:
            differs = ~x.eqNullSafe(y)
        flags.append(F.when(differs, F.lit(c)))
    value_cols = F.filter(F.array(*flags), lambda v: v.isNotNull()) if flags else F.array().cast("array<string>")
    presence = (
        F.when(F.col("_in_a").isNull(), F.lit("only_in_b"))
        .when(F.col("_in_b").isNull(), F.lit("only_in_a"))
    )
    rows = j.select(
        presence.alias("_presence"), key_text.alias("key_text"), value_cols.alias("_cols")
    )
    missing = rows.filter(F.col("_presence").isNotNull()).select(
        F.col("_presence").alias("diff_kind"), "key_text", F.lit(None).cast("string").alias("column_name")
    )
    values = rows.filter(F.col("_presence").isNull()).select(
        F.lit("value").alias("diff_kind"), "key_text", F.explode("_cols").alias("column_name")
    )
    schema = spark.createDataFrame(schema_rows, DIFF_SCHEMA)
    return schema.unionByName(missing).unionByName(values)


