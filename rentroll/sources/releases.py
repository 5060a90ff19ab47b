"""Published tables that change all at once.

A release writes its tables into a version folder of its own and never touches earlier files. What is
published is named by a catalog, a small table below the same root: every release appends one file to it that lists
each table, or each part of a table, with its folder. Readers take the entries of the latest release. The file
appears in one step, so a stop at any point leaves readers with all old or all new tables, and a reader that
has begun on the old ones can finish. Old versions stay until someone deletes their folders.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG = "catalog"
_CATALOG_SCHEMA = "release long, token string, layer string, table_name string, part string, folder string, columns string"


class Entry(NamedTuple):
    """A published table (``part`` is None) or one part of it, its folder below the root and its schema as JSON."""

    layer: str
    table_name: str
    part: str | None
    folder: str
    columns: str


def new_version() -> str:
    """The folder of a new version, relative to the root."""
    return f"versions/{uuid.uuid4().hex}"


def _latest(spark: SparkSession, root: str) -> tuple[int, list[Entry]]:
    try:
        catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(os.path.join(root, CATALOG))
        last = catalog.agg(F.max(F.struct("release", "token")).alias("last")).first().last
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last is None:
        return 0, []
    rows = catalog.where((F.col("release") == last.release) & (F.col("token") == last.token)).collect()
    return last.release, [Entry(*(r[c] for c in Entry._fields)) for r in rows]


def published_entries(spark: SparkSession, root: str) -> list[Entry]:
    """What the latest release below ``root`` consists of; empty before the first one."""
    return _latest(spark, root)[1]


def release(spark: SparkSession, root: str, entries: Iterable[Entry]) -> None:
    """Publish exactly ``entries``, whose files are complete, in place of all that was published before."""
    number, token = _latest(spark, root)[0] + 1, uuid.uuid4().hex
    rows = [(number, token, *entry) for entry in entries]
    spark.createDataFrame(rows, _CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, CATALOG))


def read_entries(spark: SparkSession, root: str, entries: Iterable[Entry]) -> DataFrame:
    """One table from its entries, which share a schema."""
    entries = list(entries)
    schema = T.StructType.fromJson(json.loads(entries[0].columns))
    return spark.read.schema(schema).parquet(*[os.path.join(root, e.folder) for e in entries]).select(*schema.names)


def published_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """A table as the latest release has it. Raises KeyError if it has none of that name."""
    own = [e for e in published_entries(spark, root) if (e.layer, e.table_name) == (layer, name)]
    if not own:
        raise KeyError(f"{layer}/{name} is not published below {root}")
    return read_entries(spark, root, own)
