"""The live board of work orders: events in any order, late files and restarts against the batch result."""

import datetime as dt
import os
import random
import tempfile

from rentroll.operators import conform
from rentroll.streaming import order_board as ob
from support import raw, ts

ORDERS = "work_order_id string, property_id string, unit_id string, priority string, opened_at timestamp_ntz"


def orders(spark, n):
    priorities = ["emergency", "high", "normal", "low", "other"]
    rows = [(f"W{i:03}", "P", "U", priorities[i % 5], dt.datetime(2026, 6, 1 + i % 29, 8) if i % 7 else dt.datetime(2023, 6, 1)) for i in range(n)]
    return spark.createDataFrame(rows, ORDERS)


def event(number, order, status, at, sequence):
    return {"status_event_id": f"E{number:04}", "work_order_id": order, "status": status, "event_at": at, "event_sequence": sequence}


def test_deadlines_are_judged_by_the_state_when_they_passed(spark):
    events = raw(spark, "work_order_status_history", [
        event(1, "W001", "Opened", ts("2026-06-02 08:00:00"), 1),
        event(2, "W001", "closed", ts("2026-06-03 07:00:00"), 2),
        event(3, "W001", "reopened", ts("2026-06-04 08:00:00"), 3),  # after the deadline
        event(4, "W002", "opened", ts("2026-06-03 08:00:00"), 1),
        event(5, "W002", "closed", ts("2026-06-08 08:00:00"), 2),  # too late
        event(6, "W003", "opened", ts("2026-07-03 08:00:00"), 1),  # after the cutoff
        event(7, "W028", "opened", ts("2026-06-30 08:00:00"), 1),  # opened before the policy
        event(8, "W004", "opened", ts("2026-06-06 08:00:00"), 1),  # no policy for the priority
        event(9, "W005", "closed", ts("2026-06-01 08:00:00"), 1),  # before the order opened
    ])
    known = orders(spark, 40)
    got = {r.work_order_id: (r.latest_status, r.reopen_count, r.status_at_due, r.deadline_missed) for r in ob.order_status(events, known, conform.dim_sla_policy(spark)).collect()}
    assert got == {
        "W001": ("reopened", 1, "closed", False), "W002": ("closed", 0, "opened", True),
        "W028": ("opened", 0, None, None), "W004": ("opened", 0, None, None),
    }


def test_the_stream_ends_in_the_batch_result_also_after_a_stop(spark):
    folder, board = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    rng, policy, known = random.Random(4), conform.dim_sla_policy(spark), orders(spark, 60)
    rows = [
        event(i, f"W{rng.randint(0, 65):03}", rng.choice(["opened", "in_progress", "closed", "reopened"]), dt.datetime(2026, 6, rng.randint(1, 30), rng.randint(0, 23)), rng.randint(0, 5))
        for i in range(600)
    ]
    assert ob.read_order_board(spark, board).count() == 0

    def run():
        events = ob.read_event_stream(spark, os.path.join(folder, "*"), files_per_batch=1)
        ob.start_order_board(ob.order_status(events, known, policy), board, once=True).awaitTermination()

    def deliver(part):
        raw(spark, "work_order_status_history", part).coalesce(2).write.mode("append").parquet(os.path.join(folder, "events"))

    deliver(rows[:300])
    run()
    changes = spark.read.parquet(os.path.join(board, "changes"))
    # A batch that was written but not recorded as done is written again.
    last = changes.agg({"batch": "max"}).first()[0]
    spark.createDataFrame(changes.where(f"batch = {last}").collect(), changes.schema).write.mode("append").parquet(os.path.join(board, "changes"))
    deliver(rows[300:])
    run()
    batch = ob.order_status(raw(spark, "work_order_status_history", rows), known, policy)
    got = sorted(map(tuple, ob.read_order_board(spark, board).collect()))
    assert got == sorted(map(tuple, batch.collect())) and len(got) > 40
