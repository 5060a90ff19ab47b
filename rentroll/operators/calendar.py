"""The day calendar of history and coming year, with what happens on each day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import AsOf
from ..functions.numeric import money


def portfolio_calendar(
    leases: DataFrame, charges: DataFrame, payments: DataFrame, work_orders: DataFrame, as_of: AsOf | None = None
) -> DataFrame:
    """One row per day from the history start to a year after the reporting date, also for days without events.

    Events of all kinds become rows of one shape and are summed per day together.
    """
    t = AsOf.of(as_of)
    day, one = F.col("date_key"), F.lit(1)
    measures = {
        "lease_starts": (leases, "lease_start_date", one),
        "lease_ends": (leases, "lease_end_date", one),
        "rent_due": (charges.filter(F.col("charge_type") == "rent"), "due_date", F.col("net_charge_amount")),
        "cash_received": (payments.filter(F.col("payment_status") == "posted"), "payment_date", F.col("payment_amount")),
        "orders_opened": (work_orders, "opened_at", one),
    }
    events = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [df.select(F.to_date(on).alias("date_key"), amount.alias(name)) for name, (df, on, amount) in measures.items()],
    )
    daily = events.groupBy("date_key").agg(*[F.sum(name).alias(name) for name in measures])
    days = leases.sparkSession.range(1).select(F.explode(F.sequence(t.history_start_col, t.forecast_end_col)).alias("date_key"))
    # Spark numbers the days of the week from Monday 0.
    weekday = F.weekday(day) + 1
    return days.join(daily, "date_key", "left").select(
        "date_key", F.year(day).alias("calendar_year"), F.quarter(day).alias("calendar_quarter"),
        F.month(day).alias("month_number"), F.date_format(day, "MMMM").alias("month_name"),
        F.trunc(day, "month").alias("month_start_date"), F.last_day(day).alias("month_end_date"),
        weekday.alias("iso_day_of_week"), (weekday >= 6).alias("is_weekend"), (day == t.as_of_col).alias("is_analytics_cutoff"),
        *[
            (money(F.coalesce(name, F.lit(0))) if name in ("rent_due", "cash_received") else F.coalesce(name, F.lit(0)).cast("long")).alias(name)
            for name in measures
        ],
    )
