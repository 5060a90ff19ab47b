"""Cleaning: normalise each raw table and keep its valid rows.

Each function takes the typed raw table (and, where a row must point at a valid parent, the
cleaned parent) and returns the kept rows. Codes are trimmed and case-folded, names trimmed,
``is_synthetic`` dropped. A NULL in a required comparison drops the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROVENANCE = ["source_system", "source_record_id", "source_loaded_at"]

# Suffix of the balanced adjustment journals booked on properties after their sale; these
# journals are excluded from every ledger report by default.
ADJUSTMENT_JOURNAL_SUFFIX = "-ADJ-0001"


def _c(name: str) -> Column:
    return F.col(name)


def _code_lower(name: str) -> Column:
    return F.lower(F.trim(_c(name)))


def _code_upper(name: str) -> Column:
    return F.upper(F.trim(_c(name)))


def _keep(df: DataFrame, cond: Column) -> DataFrame:
    # coalesce: a NULL predicate drops the row, as in SQL WHERE.
    return df.filter(F.coalesce(cond, F.lit(False)))


_ACTIVE = "active_from is not null and (active_to is null or active_to >= active_from)"
_ACTIVE_FAULT = "the active period has no start or ends before it"

# What a normalised row must satisfy on its own, by raw table, each under the fault that a row has otherwise.
RULES = {
    "rental_properties": {"the property has no id": "property_id is not null", _ACTIVE_FAULT: _ACTIVE},
    "rental_units": {
        "the unit has no id": "unit_id is not null",
        _ACTIVE_FAULT: _ACTIVE,
        "the market rent is missing or negative": "market_rent >= 0",
    },
    "tenants": {
        "the tenant has no id": "tenant_id is not null",
        "the creation date is missing": "created_date is not null",
    },
    "service_vendors": {"the vendor has no id": "vendor_id is not null", _ACTIVE_FAULT: _ACTIVE},
    "leases": {
        "the lease has no id": "lease_id is not null",
        "the term has no start or end, or ends before it starts": "lease_end_date >= lease_start_date",
        "the resident moves out before moving in":
            "move_in_date is null or move_out_date is null or move_out_date >= move_in_date",
        "the monthly rent is missing or negative": "monthly_rent >= 0",
    },
    "charges": {
        "the charge has no id": "charge_id is not null",
        "a charge, due or posting date is missing":
            "charge_date is not null and due_date is not null and posted_at is not null",
        "the approved credit is missing, negative or above the amount":
            "approved_credit_amount >= 0 and approved_credit_amount <= abs(charge_amount)",
        "the amount is negative though it is no write-off": "charge_type = 'writeoff' or charge_amount >= 0",
    },
    "payments": {
        "the payment has no id": "payment_id is not null",
        "the payment date is missing": "payment_date is not null",
        "the amount is missing or negative": "payment_amount >= 0",
    },
    "payment_allocations": {
        "the allocation has no id": "payment_allocation_id is not null",
        "the allocation date is missing": "allocation_date is not null",
        "the amount is missing or negative": "allocated_amount >= 0",
    },
    "gl_entries": {
        "the line or its journal has no id": "gl_entry_id is not null and journal_id is not null",
        "the posting date is missing": "posting_date is not null",
        "a debit or credit is missing or negative": "debit_amount >= 0 and credit_amount >= 0",
    },
    "budgets": {
        "the budget row has no id": "budget_id is not null",
        "the month is missing": "budget_month is not null",
        "the amount is missing or negative": "budget_amount >= 0",
    },
    "work_orders": {
        "the order has no id": "work_order_id is not null",
        "the opening time is missing": "opened_at is not null",
        "the order was answered or closed before it opened":
            "(first_response_at is null or first_response_at >= opened_at)"
            " and (closed_at is null or closed_at >= opened_at)",
        "a cost is missing or negative": "labor_cost >= 0 and material_cost >= 0 and vendor_cost >= 0",
    },
    "work_order_status_history": {
        "the event has no id": "status_event_id is not null",
        "the sequence number is missing or not positive": "event_sequence > 0",
    },
}


def first_fault(table: str) -> Column:
    """The first rule that a normalised row breaks, in words; NULL for a row that keeps all."""
    return F.coalesce(
        *[F.when(~F.coalesce(F.expr(rule), F.lit(False)), F.lit(fault)) for fault, rule in RULES[table].items()]
    )


def _valid(df: DataFrame, table: str) -> DataFrame:
    return df.filter(" and ".join(f"({rule})" for rule in RULES[table].values()))


def normalize_properties(raw: DataFrame, *carried: str) -> DataFrame:
    """Property rows with trimmed names, upper-cased codes and the stated unit count."""
    return raw.select(
        "property_id",
        F.trim(_c("property_name")).alias("property_name"),
        _code_upper("market_id").alias("market_id"),
        _code_upper("property_class").alias("property_class"),
        _c("unit_count").alias("stated_unit_count"),
        "active_from",
        "active_to",
        *PROVENANCE, *carried,
    )


def clean_properties(raw: DataFrame) -> DataFrame:
    """Properties with an id and a consistent active interval."""
    return _valid(normalize_properties(raw), "rental_properties")


def normalize_units(raw: DataFrame, *carried: str) -> DataFrame:
    """Unit rows with trimmed numbers and without bedroom, bathroom and area columns."""
    return raw.select(
        "unit_id",
        "property_id",
        F.trim(_c("unit_number")).alias("unit_number"),
        "market_rent",
        "is_rentable",
        "active_from",
        "active_to",
        *PROVENANCE, *carried,
    )


def clean_units(raw: DataFrame) -> DataFrame:
    """Units with an id, a consistent active interval and a non-negative market rent."""
    return _valid(normalize_units(raw), "rental_units")


def normalize_tenants(raw: DataFrame, *carried: str) -> DataFrame:
    """Tenant rows with trimmed names."""
    return raw.select(
        "tenant_id", F.trim(_c("tenant_name")).alias("tenant_name"), "created_date", *PROVENANCE, *carried
    )


def clean_tenants(raw: DataFrame) -> DataFrame:
    """Tenants with an id and a creation date."""
    return _valid(normalize_tenants(raw), "tenants")


def normalize_vendors(raw: DataFrame, *carried: str) -> DataFrame:
    """Vendor rows with trimmed names and without the specialty."""
    return raw.select(
        "vendor_id",
        F.trim(_c("vendor_name")).alias("vendor_name"),
        "active_from",
        "active_to",
        *PROVENANCE, *carried,
    )


def clean_vendors(raw: DataFrame) -> DataFrame:
    """Vendors with an id and a consistent active interval."""
    return _valid(normalize_vendors(raw), "service_vendors")


LEASE_COLUMNS = [
    "lease_id", "property_id", "unit_id", "tenant_id", "lease_start_date", "lease_end_date",
    "move_in_date", "move_out_date", "signed_date", "monthly_rent", "renewal_of_lease_id",
    "lease_outcome", *PROVENANCE,
]


def normalize_leases(raw: DataFrame, *carried: str) -> DataFrame:
    """Lease rows with the outcome folded to lower case; status dropped."""
    return raw.select(
        "lease_id", "property_id", "unit_id", "tenant_id", "lease_start_date",
        "lease_end_date", "move_in_date", "move_out_date", "signed_date", "monthly_rent",
        "renewal_of_lease_id", _code_lower("outcome").alias("lease_outcome"), *PROVENANCE, *carried,
    )


def clean_leases(raw: DataFrame) -> DataFrame:
    """Valid lease terms, without those that overlap an earlier term of the same unit.

    A lease L is dropped when another valid lease O of its unit sorts before it by
    (start, lease_id) and ``O.start < L.end and O.end > L.start``. O need not survive itself.
    Instead of pairing leases, one window over each unit computes the largest end of the
    leases sorted before L (and, for one-day leases, of those starting strictly earlier).
    """
    valid = _valid(normalize_leases(raw), "leases")
    # A NULL unit matches no other lease: give each such lease its own window partition.
    part = [_c("unit_id"), F.when(_c("unit_id").isNull(), _c("lease_id"))]
    by_rows = (
        Window.partitionBy(*part)
        .orderBy("lease_start_date", "lease_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_day = F.unix_date(_c("lease_start_date"))
    by_start = (
        Window.partitionBy(*part).orderBy(start_day).rangeBetween(Window.unboundedPreceding, -1)
    )
    start, end = _c("lease_start_date"), _c("lease_end_date")
    marked = valid.withColumn("_prev_end", F.max("lease_end_date").over(by_rows)).withColumn(
        "_earlier_end", F.max("lease_end_date").over(by_start)
    )
    overlapped = F.when(start < end, _c("_prev_end") > start).otherwise(_c("_earlier_end") > start)
    return marked.filter(~F.coalesce(overlapped, F.lit(False))).select(*LEASE_COLUMNS)


CHARGE_COLUMNS = [
    "charge_id", "property_id", "unit_id", "lease_id", "tenant_id", "charge_date", "due_date",
    "charge_type", "charge_amount", "approved_credit_amount", "posted_at", *PROVENANCE,
]


def normalize_charges(raw: DataFrame, *carried: str) -> DataFrame:
    """Charge rows with the type folded to lower case and the amount as charge_amount."""
    return raw.select(
        "charge_id", "property_id", "unit_id", "lease_id", "tenant_id", "charge_date",
        "due_date", _code_lower("charge_type").alias("charge_type"),
        _c("amount").alias("charge_amount"), "approved_credit_amount", "posted_at",
        *PROVENANCE, *carried,
    )


def clean_charges(raw: DataFrame, *join_keys: str) -> DataFrame:
    """Valid charges; rows equal in every column collapse to one.

    With ``join_keys`` the rows are laid out for a join on these columns, which then needs no shuffle of its own:
    equal rows agree in them too and meet in the same partition.
    """
    # The rules are row-local, so filtering before the de-duplication shuffle is exact.
    valid = _valid(normalize_charges(raw), "charges")
    return (valid.repartition(*join_keys) if join_keys else valid).dropDuplicates()


def normalize_payments(raw: DataFrame, *carried: str) -> DataFrame:
    """Payment rows with the amount as payment_amount and the status folded; method dropped."""
    return raw.select(
        "payment_id", "property_id", "tenant_id", "payment_date",
        _c("amount").alias("payment_amount"), _code_lower("status").alias("payment_status"),
        "posted_at", *PROVENANCE, *carried,
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Payments with an id, a date and a non-negative amount."""
    return _valid(normalize_payments(raw), "payments")


ALLOCATION_COLUMNS = [
    "payment_allocation_id", "payment_id", "charge_id", "allocated_amount", "allocation_date",
    *PROVENANCE,
]


def normalize_allocations(raw: DataFrame, *carried: str) -> DataFrame:
    """Allocation rows without the synthetic flag."""
    return raw.select(*ALLOCATION_COLUMNS, *carried)


def clean_allocations(raw: DataFrame, payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Allocations whose payment and charge exist and share property and tenant.

    One row per matching (payment row, charge row) pair, as an inner join gives.
    """
    alloc = _valid(normalize_allocations(raw), "payment_allocations")
    pay = payments.select(
        "payment_id", _c("property_id").alias("_pay_property"), _c("tenant_id").alias("_pay_tenant")
    )
    chg = charges.select(
        "charge_id", _c("property_id").alias("_pay_property"), _c("tenant_id").alias("_pay_tenant")
    )
    return alloc.join(pay, "payment_id").join(
        chg, ["charge_id", "_pay_property", "_pay_tenant"]
    ).select(*ALLOCATION_COLUMNS)


GL_COLUMNS = [
    "gl_entry_id", "journal_id", "property_id", "posting_date", "account_code", "account_name",
    "account_type", "debit_amount", "credit_amount", "entry_description", *PROVENANCE,
]


def normalize_gl_entries(raw: DataFrame, *carried: str) -> DataFrame:
    """Ledger rows with folded codes and types, trimmed names; work order dropped."""
    return raw.select(
        "gl_entry_id", "journal_id", "property_id", "posting_date",
        _code_upper("account_code").alias("account_code"),
        F.trim(_c("account_name")).alias("account_name"),
        _code_lower("account_type").alias("account_type"),
        "debit_amount", "credit_amount", _c("description").alias("entry_description"),
        *PROVENANCE, *carried,
    )


def clean_gl_entries(
    raw: DataFrame,
    excluded_journals: Sequence[str] | None = None,
    excluded_suffix: str | None = ADJUSTMENT_JOURNAL_SUFFIX,
) -> DataFrame:
    """Valid ledger lines outside the excluded journals.

    ``excluded_journals`` lists journal ids to drop; by default every journal whose id ends
    in ``excluded_suffix`` is dropped. Unbalanced journals are kept.
    """
    kept = _valid(normalize_gl_entries(raw), "gl_entries")
    if excluded_journals is not None:
        return kept.filter(~_c("journal_id").isin(list(excluded_journals))) if excluded_journals else kept
    return kept.filter(~_c("journal_id").endswith(excluded_suffix)) if excluded_suffix else kept


def normalize_budgets(raw: DataFrame, *carried: str) -> DataFrame:
    """Budget rows with months truncated and folded codes and types."""
    return raw.select(
        "budget_id", "property_id", F.trunc("budget_month", "month").alias("budget_month"),
        _code_upper("account_code").alias("account_code"),
        F.trim(_c("account_name")).alias("account_name"),
        _code_lower("account_type").alias("account_type"),
        "budget_amount", *PROVENANCE, *carried,
    )


def clean_budgets(raw: DataFrame) -> DataFrame:
    """Budgets with an id, a month and a non-negative amount."""
    return _valid(normalize_budgets(raw), "budgets")


WORK_ORDER_COLUMNS = [
    "work_order_id", "property_id", "unit_id", "vendor_id", "opened_at", "first_response_at",
    "closed_at", "work_order_status", "priority", "category", "maintenance_type", "labor_cost",
    "material_cost", "vendor_cost", *PROVENANCE,
]


def normalize_work_orders(raw: DataFrame, *carried: str) -> DataFrame:
    """Work-order rows with folded status, priority, category and type; description dropped."""
    return raw.select(
        "work_order_id", "property_id", "unit_id", "vendor_id", "opened_at",
        "first_response_at", "closed_at", _code_lower("status").alias("work_order_status"),
        _code_lower("priority").alias("priority"), _code_lower("category").alias("category"),
        _code_lower("maintenance_type").alias("maintenance_type"), "labor_cost",
        "material_cost", "vendor_cost", *PROVENANCE, *carried,
    )


def clean_work_orders(raw: DataFrame, vendors: DataFrame) -> DataFrame:
    """Valid work orders of a known vendor (orders without a vendor drop out)."""
    kept = _valid(normalize_work_orders(raw), "work_orders")
    return kept.join(vendors.select("vendor_id"), "vendor_id", "left_semi").select(
        *WORK_ORDER_COLUMNS
    )


EVENT_COLUMNS = [
    "status_event_id", "work_order_id", "work_order_status", "event_at", "event_sequence",
    *PROVENANCE,
]


def normalize_status_events(raw: DataFrame, *carried: str) -> DataFrame:
    """Status events with the status folded to lower case."""
    return raw.select(
        "status_event_id", "work_order_id", _code_lower("status").alias("work_order_status"),
        "event_at", "event_sequence", *PROVENANCE, *carried,
    )


def clean_status_events(raw: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Events of valid orders, not before the order opened, with a positive sequence."""
    df = _valid(normalize_status_events(raw), "work_order_status_history")
    orders = work_orders.select("work_order_id", _c("opened_at").alias("_opened_at"))
    joined = df.join(orders, "work_order_id")
    return _keep(joined, _c("event_at") >= _c("_opened_at")).select(*EVENT_COLUMNS)


def clean_rent_benchmarks(raw: DataFrame) -> DataFrame:
    """Fair-market-rent benchmark rows by market, bedrooms and fiscal year.

    Expects ``market_id, state_code, county_name, bedrooms, fiscal_year, fmr_amount,
    benchmark_label, source_url`` plus provenance. Keeps rows with a market, bedrooms >= 0, a positive fiscal
    year and a non-negative amount.
    """
    df = raw.select(
        _code_upper("market_id").alias("market_id"),
        _code_upper("state_code").alias("state_code"),
        F.trim(_c("county_name")).alias("county_name"),
        "bedrooms",
        "fiscal_year",
        "fmr_amount",
        "benchmark_label",
        _c("source_url").alias("benchmark_source_url"),
        *PROVENANCE,
    )
    return _keep(
        df,
        _c("market_id").isNotNull()
        & (_c("bedrooms") >= 0)
        & (_c("fiscal_year") > 0)
        & (_c("fmr_amount") >= 0),
    )

