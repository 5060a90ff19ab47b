"""Builders of small raw tables for tests (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rentroll.sources.schemas import SCHEMAS

LOADED = dt.datetime(2026, 6, 30, 6, 0, 0)


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    filled = []
    for i, r in enumerate(rows):
        base = {
            "source_system": "test",
            "source_record_id": f"{table}-{i}",
            "source_loaded_at": LOADED,
            "is_synthetic": True,
        }
        base.update(r)
        filled.append(tuple(base.get(f.name) for f in schema.fields))
    return spark.createDataFrame(filled, schema)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
