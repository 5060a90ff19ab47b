"""Document fingerprints as threshold-scaled sketches.

Every run of twelve bytes is hashed and each hash below a fixed fraction of the range is kept, so
a fingerprint grows with its text, two fingerprints merge by union, and the containment of a
short text in a very long one can be estimated. Short texts keep at least ``LEAST`` of their smallest
hashes; a fingerprint then states its own, higher threshold, and two fingerprints are compared
below the lower one of theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentroll.llm.shingles import mix

WIDTH = 12
FRACTION = 64
LEAST = 32
_TOP = 2**32 - 1


def sketch(text: str) -> np.ndarray:
    """The threshold followed by the sorted kept hashes, 32 bits each; empty for an empty text."""
    raw = text.encode("utf-8", "surrogatepass")
    if not raw:
        return np.empty(0, np.uint32)
    raw = raw.ljust(WIDTH, b"\0")
    n = len(raw) - WIDTH + 1
    head = np.ndarray(n, "<u8", raw, 0, (1,))
    tail = np.ndarray(n, "<u4", raw, 8, (1,))
    h = (mix(head * np.uint64(0x9E3779B97F4A7C15) + tail) >> np.uint64(32)).astype(np.uint32)
    threshold = _TOP // FRACTION
    kept = np.unique(h[h <= threshold])
    if len(kept) < LEAST:
        every = np.unique(h)
        kept = every[:LEAST]
        threshold = _TOP if len(every) <= LEAST else max(threshold, int(kept[-1]))
    return np.r_[np.uint32(threshold), kept]


def encode(fingerprint: np.ndarray) -> str:
    """Eight hex digits for the threshold and each hash."""
    return fingerprint.astype(">u4").tobytes().hex()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def _common(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    limit = min(a[0], b[0])
    p, q = a[1:][a[1:] <= limit], b[1:][b[1:] <= limit]
    return len(np.intersect1d(p, q, assume_unique=True)), len(p), len(q)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts; 1 for two empty ones, 0 if only one is empty."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both, p, q = _common(a, b)
    return both / max(1, p + q - both)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text that the second one contains."""
    if not len(a) or not len(b):
        return float(not len(a))
    both, p, _ = _common(a, b)
    return both / max(1, p)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of two texts taken together."""
    if not len(a) or not len(b):
        return a if len(a) else b
    limit = min(a[0], b[0])
    return np.r_[limit, np.union1d(a[1:][a[1:] <= limit], b[1:][b[1:] <= limit])].astype(np.uint32)


@F.pandas_udf(T.StringType())
def fingerprint_udf(texts: pd.Series) -> pd.Series:
    """The encoded fingerprint of each text; null counts as empty."""
    return texts.map(lambda t: encode(sketch(t or "")))


def fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every input row with its ``fingerprint``, which replaces a column of that name.

    Equal texts have equal fingerprints; null and empty texts have the empty string.
    """
    return docs.withColumn("fingerprint", fingerprint_udf(F.col(text_col)))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of the following one."""
    part = len(text) // 4
    return text[: len(text) - part] + following[:part]


_STABILITY = (
    "id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None
    for frame in frames:
        rows = []
        for stretch, borrowed, doc, text in zip(frame["stretch"], frame["borrowed"], frame["id"], frame["text"]):
            own = sketch(text)
            if last is not None and last[0] == stretch:
                _, before, earlier, known = last
                changed = edited(earlier, text)
                other = sketch(changed)
                digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
                rows.append((before, len(earlier), digest, encode(known), encode(other), likeness(known, other), likeness(known, own)))
            last = None if borrowed else (stretch, doc, text, own)
        yield pd.DataFrame(rows, columns=[
            "id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
        ])


def fingerprint_stability(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to an edit and to another document, for every document.

    The edit replaces the last quarter of a text by the beginning of the next document in the
    order of ids (the first one follows the last). ``near_edited`` and ``near_next`` compare a text's
    fingerprint with that of its edited text and of the next document. Null texts count as empty.
    Rows that repeat an id follow one another in the order of a hash of their text; rows with a null id
    come first. A single document is its own next one; an empty table gives an empty result.

    Ids are cut into stretches at estimated quantiles. Each stretch also borrows the first
    document of the next one, so one shuffle brings every text next to its successor and the
    texts stream through sorted partitions.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    stretches = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / stretches for i in range(1, stretches)]
    cuts = rows.agg(F.percentile_approx("id", shares, 10 * stretches)).first()[0] or []
    cuts = sorted(set(cuts))
    bounds = F.array(*[F.lit(c) for c in cuts]).cast(f"array<{dict(rows.dtypes)['id']}>")
    stretch = F.coalesce(F.size(F.filter(bounds, lambda c: c <= F.col("id"))), F.lit(0))
    rows = rows.withColumn("stretch", stretch).withColumn("borrowed", F.lit(False))
    order = F.struct(F.col("id").isNotNull().alias("known"), "id", F.xxhash64("text").alias("tie"))
    first = rows.groupBy("stretch").agg(F.min(order).alias("first")).collect()
    starts = sorted((r["stretch"], r["first"]["id"], r["first"]["tie"]) for r in first)
    if not starts:
        return docs.sparkSession.createDataFrame([], _STABILITY.format(kind=dict(rows.dtypes)["id"])).withColumnRenamed("id", id_col)
    before = docs.sparkSession.createDataFrame(
        [(starts[i - 1][0], at, doc, tie) for i, (at, doc, tie) in enumerate(starts)],
        f"previous int, at int, first {dict(rows.dtypes)['id']}, tie long",
    )
    heads = (
        rows.join(F.broadcast(before), F.col("id").eqNullSafe(F.col("first")) & (F.xxhash64("text") == F.col("tie")))
        .dropDuplicates(["previous"])
        .select("id", "text", F.col("previous").alias("stretch"), F.lit(True).alias("borrowed"))
    )
    laid = rows.unionByName(heads).repartition("stretch").sortWithinPartitions(
        "stretch", "borrowed", F.col("id").isNotNull(), "id", F.xxhash64("text")
    )
    compared = laid.mapInPandas(_compare, _STABILITY.format(kind=dict(rows.dtypes)["id"]))
    return compared.withColumnRenamed("id", id_col)
