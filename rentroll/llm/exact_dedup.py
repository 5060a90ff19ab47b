"""Exact duplicates by most-significant-digit radix partitioning of whole texts.

Texts are split by their byte length and their leading bytes; only groups that still hold
several rows are split again by a longer prefix, until a group is a single row or its texts have
ended. A node of the radix tree is named by the prefix itself, so equality rests on the bytes
and not on a digest, and a large group of copies is only ever counted with map-side combining,
never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_DIGIT = 64
GROWTH = 64

_LENGTH, _PREFIX, _ROW = "__length", "__prefix", "__row"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every input row with ``keep_id``, ``group_size`` and ``kept``.

    Rows belong together when their texts are the same bytes; a null text counts as empty. The
    row with the largest id stays (``kept``), ``keep_id`` is its id and ``group_size`` the
    number of rows with that text. Exactly one row of each text stays, also where rows repeat both
    id and text or have no id. An empty table gives an empty result; columns of the input that
    carry one of the three result names are replaced.
    """
    results = ("keep_id", "group_size", "kept")
    columns = [c for c in docs.columns if c not in results]
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    width = FIRST_DIGIT
    level = docs.select(*columns, F.octet_length(text).alias(_LENGTH))
    parts = []
    while True:
        rows = level.withColumn(_PREFIX, F.substring(text, 1, width))
        shared = rows.groupBy(_LENGTH, _PREFIX).count().where("count > 1").select(_LENGTH, _PREFIX)
        parts.append(
            rows.join(shared, [_LENGTH, _PREFIX], "left_anti")
            .select(*columns, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
        )
        # The checkpoint fixes the row numbers, which decide between rows of the same id.
        level = (
            rows.join(shared, [_LENGTH, _PREFIX], "left_semi").drop(_PREFIX)
            .withColumn(_ROW, F.monotonically_increasing_id()).checkpoint()
        )
        longest = level.agg(F.max(_LENGTH)).first()[0]
        if longest is None or longest <= width:
            break
        width = min(width * GROWTH, 2**31 - 1)
    last = F.max(F.struct(F.col(id_col).alias("id"), F.col(_ROW).alias("row"))).alias("last")
    classes = level.groupBy(text.alias(_PREFIX)).agg(last, F.count(F.lit(1)).alias("group_size"))
    parts.append(
        level.withColumn(_PREFIX, text).join(classes, _PREFIX)
        .select(*columns, F.col("last.id").alias("keep_id"), "group_size", (F.col(_ROW) == F.col("last.row")).alias("kept"))
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
