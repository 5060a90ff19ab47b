"""Declared schemas of the twelve raw tables a portfolio delivery consists of.

Ids, codes, names and texts are strings; money is ``decimal(18,2)``; business dates are dates;
event and load times are zone-less timestamps. Every table ends with the same four provenance
columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
I = T.IntegerType()
B = T.BooleanType()
MONEY = T.DecimalType(18, 2)

PROVENANCE = [
    ("source_system", S),
    ("source_record_id", S),
    ("source_loaded_at", TS),
    ("is_synthetic", B),
]

_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "rental_properties": [
        ("property_id", S), ("property_name", S), ("market_id", S), ("county_name", S),
        ("state_code", S), ("property_class", S), ("year_built", I), ("unit_count", I),
        ("active_from", D), ("active_to", D),
    ],
    "rental_units": [
        ("unit_id", S), ("property_id", S), ("unit_number", S), ("bedrooms", I),
        ("bathrooms", T.DecimalType(3, 1)), ("square_feet", I), ("market_rent", MONEY),
        ("is_rentable", B), ("active_from", D), ("active_to", D),
    ],
    "tenants": [("tenant_id", S), ("tenant_name", S), ("created_date", D)],
    "leases": [
        ("lease_id", S), ("property_id", S), ("unit_id", S), ("tenant_id", S),
        ("lease_start_date", D), ("lease_end_date", D), ("move_in_date", D),
        ("move_out_date", D), ("signed_date", D), ("monthly_rent", MONEY), ("status", S),
        ("renewal_of_lease_id", S), ("outcome", S),
    ],
    "charges": [
        ("charge_id", S), ("property_id", S), ("unit_id", S), ("lease_id", S),
        ("tenant_id", S), ("charge_date", D), ("due_date", D), ("charge_type", S),
        ("amount", MONEY), ("approved_credit_amount", MONEY), ("posted_at", TS),
    ],
    "payments": [
        ("payment_id", S), ("property_id", S), ("tenant_id", S), ("payment_date", D),
        ("amount", MONEY), ("payment_method", S), ("status", S), ("posted_at", TS),
    ],
    "payment_allocations": [
        ("payment_allocation_id", S), ("payment_id", S), ("charge_id", S),
        ("allocated_amount", MONEY), ("allocation_date", D),
    ],
    "gl_entries": [
        ("gl_entry_id", S), ("journal_id", S), ("property_id", S), ("posting_date", D),
        ("account_code", S), ("account_name", S), ("account_type", S),
        ("debit_amount", MONEY), ("credit_amount", MONEY), ("work_order_id", S),
        ("description", S),
    ],
    "budgets": [
        ("budget_id", S), ("property_id", S), ("budget_month", D), ("account_code", S),
        ("account_name", S), ("account_type", S), ("budget_amount", MONEY),
    ],
    "service_vendors": [
        ("vendor_id", S), ("vendor_name", S), ("specialty", S), ("active_from", D),
        ("active_to", D),
    ],
    "work_orders": [
        ("work_order_id", S), ("property_id", S), ("unit_id", S), ("vendor_id", S),
        ("opened_at", TS), ("first_response_at", TS), ("closed_at", TS), ("status", S),
        ("priority", S), ("category", S), ("maintenance_type", S), ("description", S),
        ("labor_cost", MONEY), ("material_cost", MONEY), ("vendor_cost", MONEY),
    ],
    "work_order_status_history": [
        ("status_event_id", S), ("work_order_id", S), ("status", S), ("event_at", TS),
        ("event_sequence", I),
    ],
}

RAW_TABLES: tuple[str, ...] = tuple(_COLUMNS)

SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType([T.StructField(c, t, True) for c, t in cols + PROVENANCE])
    for name, cols in _COLUMNS.items()
}

# Published apart from the operating tables of a delivery.
SCHEMAS["rent_benchmarks"] = T.StructType(
    [
        T.StructField(c, t, True)
        for c, t in [
            ("market_id", T.StringType()), ("county_name", T.StringType()), ("state_code", T.StringType()),
            ("bedrooms", T.IntegerType()), ("fiscal_year", T.IntegerType()),
            ("fmr_amount", T.DecimalType(18, 2)), ("benchmark_label", T.StringType()),
            ("source_url", T.StringType()), *PROVENANCE,
        ]
    ]
)

# Columns a delivery must fill on every row (ids, keys, business dates, amounts, codes and
# provenance), per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "rental_properties": ("property_id", "market_id", "property_class", "unit_count",
                          "active_from"),
    "rental_units": ("unit_id", "property_id", "market_rent", "is_rentable", "active_from"),
    "tenants": ("tenant_id", "created_date"),
    "leases": ("lease_id", "property_id", "unit_id", "tenant_id", "lease_start_date",
               "lease_end_date", "monthly_rent", "outcome", "signed_date"),
    "charges": ("charge_id", "property_id", "charge_date", "due_date", "charge_type",
                "amount", "approved_credit_amount", "posted_at"),
    "payments": ("payment_id", "property_id", "tenant_id", "payment_date", "amount",
                 "status", "posted_at"),
    "payment_allocations": ("payment_allocation_id", "payment_id", "charge_id",
                            "allocated_amount", "allocation_date"),
    "gl_entries": ("gl_entry_id", "journal_id", "property_id", "posting_date",
                   "account_code", "account_name", "account_type", "debit_amount",
                   "credit_amount"),
    "budgets": ("budget_id", "property_id", "budget_month", "account_code", "account_name",
                "account_type", "budget_amount"),
    "service_vendors": ("vendor_id", "vendor_name", "active_from"),
    "work_orders": ("work_order_id", "property_id", "unit_id", "opened_at", "status",
                    "priority", "category", "maintenance_type", "labor_cost",
                    "material_cost", "vendor_cost"),
    "work_order_status_history": ("status_event_id", "work_order_id", "status", "event_at",
                                  "event_sequence"),
}
REQUIRED_COLUMNS = {
    t: cols + tuple(c for c, _ in PROVENANCE) for t, cols in REQUIRED_COLUMNS.items()
}

# The first column of each raw table is its identifier.
KEY_COLUMNS: dict[str, str] = {name: cols[0][0] for name, cols in _COLUMNS.items()}
