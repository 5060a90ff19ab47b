"""Reconciliations: journals balance, receivables roll forward, payments are not over-applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import AsOf
from ..functions.numeric import money, zero_money
from .conform import allocation_totals

TOLERANCE = 0.01


def reconcile_journals(gl: DataFrame) -> DataFrame:
    """Line count and debit/credit totals per journal, property and date (all dates)."""
    return (
        gl.groupBy("journal_id", "property_id", "posting_date")
        .agg(
            F.count(F.lit(1)).alias("entry_count"),
            money(F.sum("debit_amount")).alias("total_debit_amount"),
            money(F.sum("credit_amount")).alias("total_credit_amount"),
        )
        .withColumn(
            "balance_difference",
            money(F.col("total_debit_amount") - F.col("total_credit_amount")),
        )
        .withColumn(
            "reconciliation_status",
            F.when(F.abs("balance_difference") <= TOLERANCE, "balanced").otherwise("unbalanced"),
        )
    )


def receivable_charges(charges: DataFrame, as_of: AsOf) -> DataFrame:
    """Conformed charges posted by the cutoff and due by the reporting date."""
    return charges.filter(
        (F.col("posted_at") <= as_of.cutoff_col) & (F.col("due_date") <= as_of.as_of_col)
    )


def reconcile_receivables(
    charges: DataFrame, allocations: DataFrame, as_of: AsOf | None = None
) -> DataFrame:
    """Receivable roll-forward per property, tenant and lease.

    ending balance = gross charges - approved credits - write-offs - applied payments, where
    a write-off counts 0 toward gross and applied payments are allocations dated by the
    reporting date.
    """
    t = AsOf.of(as_of)
    totals = allocation_totals(allocations, t)
    is_writeoff = F.col("charge_type") == "writeoff"
    rolled = (
        receivable_charges(charges, t)
        .join(totals, "charge_id", "left")
        .groupBy("property_id", "tenant_id", "lease_id")
        .agg(
            F.min("charge_date").alias("first_charge_date"),
            F.max("due_date").alias("latest_due_date"),
            F.count(F.lit(1)).alias("charge_count"),
            money(F.sum(F.when(is_writeoff, F.lit(0)).otherwise(F.col("charge_amount")))).alias(
                "gross_charge_amount"
            ),
            money(F.sum("approved_credit_amount")).alias("approved_credit_amount"),
            money(F.sum("writeoff_amount")).alias("writeoff_amount"),
            money(F.coalesce(F.sum("allocated_amount"), zero_money())).alias(
                "allocated_payment_amount"
            ),
        )
    )
    formula = (
        F.col("gross_charge_amount")
        - F.col("approved_credit_amount")
        - F.col("writeoff_amount")
        - F.col("allocated_payment_amount")
    )
    return (
        rolled.withColumn("ending_ar_balance", money(formula))
        .withColumn(
            "reconciliation_status",
            F.when(F.abs(F.col("ending_ar_balance") - formula) <= TOLERANCE, "reconciled").otherwise(
                "unreconciled"
            ),
        )
        .withColumn("reconciliation_as_of_date", t.as_of_col)
    )


def tenant_statement(
    charges: DataFrame, allocations: DataFrame, as_of: AsOf | None = None
) -> DataFrame:
    """Account lines per property, tenant and lease in date order, with the running balance.

    Charges raise the balance; write-offs, credits and applied payments lower it. On one day
    charges come before payments. The last balance of an account is its receivable balance.
    """
    t = AsOf.of(as_of)
    account = ["property_id", "tenant_id", "lease_id"]
    due = receivable_charges(charges, t)
    relief = F.col("writeoff_amount") + F.col("approved_credit_amount")
    billed = due.select(
        *account,
        F.col("due_date").alias("entry_date"),
        F.col("charge_type").alias("entry_type"),
        F.col("charge_id").alias("entry_id"),
        money(
            F.when(F.col("charge_type") == "writeoff", -relief).otherwise(
                F.col("charge_amount") - F.col("approved_credit_amount")
            )
        ).alias("amount"),
        F.lit(False).alias("_paid"),
    )
    paid = (
        allocations.filter(F.col("allocation_date") <= t.as_of_col)
        .join(due.select("charge_id"), "charge_id", "left_semi")
        .select(
            *account,
            F.col("allocation_date").alias("entry_date"),
            F.lit("payment").alias("entry_type"),
            F.col("payment_allocation_id").alias("entry_id"),
            money(-F.col("allocated_amount")).alias("amount"),
            F.lit(True).alias("_paid"),
        )
    )
    lines = Window.partitionBy(*account).orderBy("entry_date", "_paid", "entry_id", "entry_type", "amount")
    running = lines.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return billed.unionByName(paid).select(
        *account,
        F.row_number().over(lines).alias("line_number"),
        "entry_date", "entry_type", "entry_id", "amount",
        money(F.sum("amount").over(running)).alias("balance_after"),
    )


def reconcile_payments(
    payments: DataFrame, allocations: DataFrame, as_of: AsOf | None = None
) -> DataFrame:
    """Applied and unapplied amount of each posted payment; negative unapplied means the
    payment is over-allocated (no tolerance)."""
    t = AsOf.of(as_of)
    applied = (
        allocations.filter(F.col("allocation_date") <= t.as_of_col)
        .groupBy("payment_id")
        .agg(money(F.sum("allocated_amount")).alias("_applied"))
    )
    posted = payments.filter(
        (F.col("payment_status") == "posted") & (F.col("posted_at") <= t.cutoff_col)
    )
    return (
        posted.join(applied, "payment_id", "left")
        .select(
            "payment_id",
            "property_id",
            "tenant_id",
            "payment_date",
            "payment_amount",
            money(F.coalesce("_applied", zero_money())).alias("allocated_amount"),
        )
        .withColumn("unapplied_amount", money(F.col("payment_amount") - F.col("allocated_amount")))
        .withColumn(
            "reconciliation_status",
            F.when(F.col("unapplied_amount") < 0, "overallocated").otherwise("reconciled"),
        )
        .withColumn("reconciliation_as_of_date", t.as_of_col)
    )


def apply_open_cash(payment_recon: DataFrame, debts: DataFrame) -> DataFrame:
    """Proposed allocations of unapplied payments to unpaid charges, oldest first within each account.

    Takes ``reconcile_payments`` and ``delinquency_aging``. Laid end to end, an account's payments and its debts each divide
    the same line of money. Every stretch between two neighbouring ends of either kind belongs to one
    payment and one debt, which is an allocation. So both are sorted into one line and the open payment and debt
    are carried along it; nothing is joined and no balance is worked off in a loop.
    """
    account = ["property_id", "tenant_id"]
    end = F.sum("_amount").over(
        Window.partitionBy(*account).orderBy("_by_date", "_by_id", "_amount").rowsBetween(Window.unboundedPreceding, 0)
    )
    money_in = payment_recon.filter(F.col("unapplied_amount") > 0).select(
        *account, F.col("payment_date").alias("_by_date"), F.col("payment_id").alias("_by_id"), F.col("unapplied_amount").alias("_amount")
    )
    owed = debts.filter(F.col("outstanding_balance") > 0).select(
        *account, F.col("due_date").alias("_by_date"), F.col("charge_id").alias("_by_id"), F.col("outstanding_balance").alias("_amount")
    )
    item = F.struct("_by_date", "_by_id", "_end")
    none = F.lit(None)
    line = money_in.withColumn("_end", end).select(*account, "_end", item.alias("_payment"), none.alias("_debt")).unionByName(
        owed.withColumn("_end", end).select(*account, "_end", none.alias("_payment"), item.alias("_debt"))
    )
    # From the far end back, the last payment and debt seen are those that reach this far.
    back = Window.partitionBy(*account).orderBy(F.desc("_end"), F.col("_payment").isNull())
    so_far = back.rowsBetween(Window.unboundedPreceding, 0)
    applied = (
        line.select(
            *account, "_end",
            F.last("_payment", ignorenulls=True).over(so_far).alias("_payment"),
            F.last("_debt", ignorenulls=True).over(so_far).alias("_debt"),
            (F.col("_end") - F.coalesce(F.lead("_end").over(back), F.lit(0))).alias("_applied"),
        )
        .filter(F.col("_payment").isNotNull() & F.col("_debt").isNotNull() & (F.col("_applied") > 0))
    )
    return applied.select(
        *account,
        F.row_number().over(Window.partitionBy(*account).orderBy("_end")).alias("allocation_number"),
        F.col("_payment._by_id").alias("payment_id"),
        F.col("_payment._by_date").alias("payment_date"),
        F.col("_debt._by_id").alias("charge_id"),
        F.col("_debt._by_date").alias("due_date"),
        money("_applied").alias("applied_amount"),
        money(F.col("_payment._end") - F.col("_end")).alias("unapplied_after"),
        money(F.col("_debt._end") - F.col("_end")).alias("outstanding_after"),
    )
