"""Work-order status kept up to date from a stream of status events.

State per order is a handful of aggregates that do not depend on the order of arrival: the last event by
sequence, the last one that happened by the repair deadline, and the number of reopenings. A late event therefore corrects
the board as if it had come in time, and no watermark may drop it. Every batch appends the orders it changed to the
board's folder; readers take the latest row of each order. A batch that is repeated after a stop appends equal
rows, which changes nothing. For many millions of orders, keep the state in Spark's RocksDB state store.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import AsOf
from ..operators.clean import clean_status_events
from ..sources.schemas import SCHEMAS

BOARD_SCHEMA = (
    "work_order_id string, property_id string, unit_id string, priority string, opened_at timestamp_ntz, "
    "latest_status string, latest_status_at timestamp_ntz, reopen_count long, resolution_due_at timestamp_ntz, "
    "status_at_due string, deadline_missed boolean"
)
_BATCH = "batch"


def read_event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw status events as a stream: every Parquet file that is or comes to lie at ``path``, a folder or a pattern."""
    reader = spark.readStream.schema(SCHEMAS["work_order_status_history"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def order_status(events: DataFrame, orders: DataFrame, policy: DataFrame, as_of: AsOf | None = None) -> DataFrame:
    """Status and missed repair deadline per order with at least one event by the cutoff.

    ``events`` are raw status events, as a table or a stream; ``orders`` are conformed work orders. A deadline is missed if the
    order was not closed when it passed, also if it was closed or reopened later. It is open (NULL)
    for orders without a policy and while it lies after the cutoff.
    """
    t = AsOf.of(as_of)
    targets = policy.select("priority", "resolution_target_hours", "effective_from", "effective_to")
    day = F.to_date("opened_at")
    in_force = (F.col("effective_from") <= day) & (F.col("effective_to").isNull() | (day <= F.col("effective_to")))
    due = F.col("opened_at") + F.make_dt_interval(hours=F.col("resolution_target_hours"))
    known = orders.select("work_order_id", "property_id", "unit_id", "priority", "opened_at")
    covered = (
        known.join(F.broadcast(targets), "priority").filter(in_force).select("work_order_id", due.alias("resolution_due_at"))
    )
    known = known.join(covered, "work_order_id", "left")
    valid = clean_status_events(events, orders).filter(F.col("event_at") <= t.cutoff_col)
    event = F.struct("event_sequence", "event_at", "status_event_id", "work_order_status")
    by_due: Column = F.when(F.col("event_at") <= F.col("resolution_due_at"), event)
    order = ["work_order_id", "property_id", "unit_id", "priority", "opened_at", "resolution_due_at"]
    state = (
        valid.select("work_order_id", event.alias("_event"), "event_at", "event_sequence", "status_event_id", "work_order_status")
        .join(known, "work_order_id")
        .groupBy(*order)
        .agg(F.max("_event").alias("_last"), F.max(by_due).alias("_at_due"), F.count_if(F.col("work_order_status") == "reopened").alias("reopen_count"))
    )
    missed = F.when(F.col("resolution_due_at") <= t.cutoff_col, ~F.coalesce(F.col("_at_due.work_order_status") == "closed", F.lit(False)))
    return state.select(
        *order[:5], F.col("_last.work_order_status").alias("latest_status"), F.col("_last.event_at").alias("latest_status_at"),
        "reopen_count", "resolution_due_at", F.col("_at_due.work_order_status").alias("status_at_due"), missed.alias("deadline_missed"),
    )


def start_order_board(
    status: DataFrame, board: str, once: bool = False, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep the board below ``board`` up to date from a streaming ``order_status``.

    With ``once`` the query takes in all events that are there and ends. Started again with the same folder, it
    goes on where it stopped.
    """

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn(_BATCH, F.lit(batch).cast("long")).write.mode("append").parquet(os.path.join(board, "changes"))

    trigger = {"availableNow": True} if once else {"processingTime": interval}
    writer = status.writeStream.outputMode("update").foreachBatch(append).trigger(**trigger)
    return writer.option("checkpointLocation", os.path.join(board, "progress")).start()


def read_order_board(spark: SparkSession, board: str) -> DataFrame:
    """The current row of every order; empty before the first batch."""
    try:
        changes = spark.read.schema(f"{BOARD_SCHEMA}, {_BATCH} long").parquet(os.path.join(board, "changes"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], BOARD_SCHEMA)
    row = F.struct(*[c for c in changes.columns if c != _BATCH])
    return changes.groupBy("work_order_id").agg(F.max_by(row, _BATCH).alias("row")).select("row.*")
