"""Typed scans of a raw delivery: one Parquet dataset per table under a root path.

Each table is checked against its declared schema before any job reads it. A missing column
stops the job; a column stored with another type is cast to the declared type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from .schemas import RAW_TABLES, SCHEMAS


class SourceSchemaError(ValueError):
    """A raw table lacks a declared column."""


def _open(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A raw table stored as ``<name>.parquet`` or as a folder ``<name>``, on any file system."""
    for path in (f"{root}/{name}.parquet", f"{root}/{name}"):
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            continue
    return None


def _problems(name: str, df: DataFrame | None) -> list[tuple]:
    found = {} if df is None else {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        expected = field.dataType.simpleString()
        if field.name not in found:
            problems.append((name, field.name, expected, None, "missing"))
        elif found[field.name] != field.dataType:
            problems.append(
                (name, field.name, expected, found[field.name].simpleString(), "type_mismatch")
            )
    return problems


def schema_problems(spark: SparkSession, root: str, tables=RAW_TABLES) -> list[tuple]:
    """(table, column, expected, actual, problem) for every declared column that is absent
    or typed differently. Reads only Parquet footers."""
    return [p for name in tables for p in _problems(name, _open(spark, root, name))]


PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


def validate_source_schemas(spark: SparkSession, root: str) -> DataFrame:
    """One row per declared column that is missing or mistyped; empty means pass."""
    return spark.createDataFrame(schema_problems(spark, root), PROBLEM_SCHEMA)


def _typed(name: str, df: DataFrame) -> DataFrame:
    found = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[name].fields
        ]
    )


def read_sources(spark: SparkSession, root: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """All raw tables, typed as declared. Raises SourceSchemaError on a missing column."""
    opened = {name: _open(spark, root, name) for name in tables}
    missing = [p for name in tables for p in _problems(name, opened[name]) if p[4] == "missing"]
    if missing:
        detail = "; ".join(f"{t}.{c}" for t, c, *_ in missing)
        raise SourceSchemaError(f"raw tables lack declared columns: {detail}")
    return {name: _typed(name, df) for name, df in opened.items()}


class LazySources(Mapping):
    """Raw tables opened and schema-checked on first use.

    A job that reads three tables opens three; a missing declared column still stops the
    job before any of its data is read.
    """

    def __init__(self, spark: SparkSession, root: str, tables=RAW_TABLES):
        self._spark, self._root, self._names = spark, root, tuple(tables)
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = read_sources(self._spark, self._root, (name,))[name]
        return self._open[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def source_load_status(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and latest load time of each raw table, before any cleaning."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("raw_record_count"),
            F.max("source_loaded_at").alias("raw_loaded_at"),
        ).select(F.lit(name).alias("affected_table"), "raw_record_count", "raw_loaded_at")
        for name, df in raw.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
