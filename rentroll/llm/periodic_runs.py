"""Stretches of words that repeat with a fixed period, found on tiles of a size that fits the period.

Periods are taken octave by octave. For periods of ``s`` to ``2 s - 1`` words a document is exploded
into tiles that overlap and have a boundary every ``2 s`` words, so that every run of four periods has a boundary
inside. A tile knows nothing of its neighbours: two Z-functions, one from its boundary to the right and
one to the left, tell for every period how far the words agree with those one period later. What it
finds are fragments ``period, low, high``: the words from ``low`` to ``high`` equal those one
period on. Fragments are then shuffled by document and period, and those that touch are stitched to runs.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

REPEATS = 4
SHORTEST = 6
BATCH_WORDS = 2_000_000

_FRAGMENTS = "array<struct<period:int,low:int,high:int>>"


def z_function(items: list[int]) -> list[int]:
    """For every position, how many items from there on equal those at the start."""
    n = len(items)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and items[k] == items[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


@lru_cache(maxsize=1 << 16)
def _largest_divisors(n: int) -> tuple[int, ...]:
    """``n`` divided by each of its prime factors."""
    out, rest, f = [], n, 2
    while rest > 1:
        f = f if f * f <= rest else rest
        if rest % f == 0:
            out.append(n // f)
            while rest % f == 0:
                rest //= f
        f += 1
    return tuple(out)


def solve_tile(words: np.ndarray, boundary: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """Fragments ``period, low, high`` around one boundary, for periods from ``octave`` to twice as much.

    A fragment ends where words differ or where the tile ends. One that is shorter than two octaves
    belongs to no run of four periods. A period is left out where a part of it is a period too.
    """
    reach = 2 * octave
    first = max(0, boundary - reach)
    after = words[boundary : boundary + 2 * reach].tolist()
    around = words[first : boundary + reach][::-1].tolist()
    before = words[first:boundary][::-1].tolist()
    to_right = z_function(after)
    # -1 equals no word, so no match runs from the pattern into the text.
    to_left = z_function([*before, -1, *around])

    def right(period: int) -> int:
        return to_right[period] if period < len(after) else 0

    def left(period: int) -> int:
        return to_left[len(around) + 1 - period] if period <= len(around) - len(before) else 0

    for period in range(octave, 2 * octave):
        low, high = min(left(period), reach), min(right(period), reach)
        if low + high < reach or not high:
            continue
        if any(left(d) >= low and right(d) + d >= high + period for d in _largest_divisors(period)):
            continue
        yield period, boundary - low, boundary + high


def _suspects(words: np.ndarray, octave: int) -> np.ndarray:
    """Boundaries at which some period of the octave can hold: the word there and enough words beside it recur."""
    width = 2 * octave
    rows = len(words) // width
    grid = words[: rows * width].reshape(rows, width)
    row, column = np.nonzero(grid[:, octave:] == grid[:, :1])
    at, period = row * width, column + octave
    sides = []
    for sign in (1, -1):
        good = np.ones(len(at), bool)
        for step in range(1, min(octave, 4)):
            here = np.maximum(at + sign * step, 0)
            there = np.minimum(here + period, len(words) - 1)
            good &= words[here] == words[there]
        sides.append(good)
    return np.unique(at[sides[0] | sides[1]])


def find_fragments(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """For each document, given as its words, the fragments of all its tiles."""
    ids: dict[bytes | int, int] = defaultdict(count().__next__)
    parts, starts, at = [], [], 0
    for n, words in enumerate(texts):
        # The mark after each document equals no word, so no fragment reaches across.
        parts.append(np.fromiter(map(ids.__getitem__, (*words, n)), np.int64, len(words) + 1))
        starts.append(at)
        at += len(words) + 1
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    longest = max(map(len, texts), default=0)
    octave = 1
    while REPEATS * octave <= longest:
        # The last tile is filled up with marks of its own.
        every = np.concatenate([*parts, np.arange(-2 * octave - 1, -1)])
        boundaries = _suspects(every, octave)
        owners = np.searchsorted(np.array(starts), boundaries, "right") - 1
        for boundary, doc in zip(boundaries.tolist(), owners.tolist()):
            first, last = starts[doc], starts[doc] + len(texts[doc])
            out[doc] += solve_tile(every[first:last], boundary - first, octave) if boundary < last else ()
        octave *= 2
    return out


def _explode_and_solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def solved(rows: list[tuple], texts: list[list[bytes]]) -> pd.DataFrame:
        found = find_fragments(texts)
        return pd.DataFrame(
            [
                (row, doc, hashlib.sha256(b" ".join(words)).hexdigest(), own, text if own else None)
                for (row, doc, text), words, own in zip(rows, texts, found)
            ],
            columns=["row", "id", "whole", "fragments", "text"],
        )

    for frame in frames:
        rows, texts, size = [], [], 0
        for row, doc, text in zip(frame["row"], frame["id"], frame["text"]):
            rows.append((row, doc, text))
            texts.append(text.encode("utf-8", "replace").split())
            size += len(texts[-1])
            if size >= BATCH_WORDS:
                yield solved(rows, texts)
                rows, texts, size = [], [], 0
        if rows:
            yield solved(rows, texts)


@F.pandas_udf(StringType())
def _digest_without(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
    """The digest of each text without the words from each begin to its end."""

    def digest(text: str, begins, ends) -> str:
        words = text.encode("utf-8", "replace").split()
        keep = np.ones(len(words), bool)
        for begin, end in zip(begins, ends):
            keep[begin:end] = False
        return hashlib.sha256(b" ".join(words[i] for i in np.flatnonzero(keep))).hexdigest()

    return pd.Series([digest(*row) for row in zip(text, begins, ends)], dtype=object)


def stitch(fragments: DataFrame) -> DataFrame:
    """Runs ``row, start, length, period`` from fragments ``row, period, low, high``."""
    by_period = Window.partitionBy("row", "period").orderBy("low", "high")
    reached = F.max("high").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("low") > reached)).cast("int")
    pieces = fragments.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_period))
    length = F.max("high") - F.min("low") + F.col("period")
    runs = pieces.groupBy("row", "period", "run").agg(F.min("low").alias("start"), length.alias("length"))
    return runs.where(F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period"))).drop("run")


def _lines(runs: Column) -> Column:
    return F.concat_ws("", F.transform(runs, lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")
    )))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, runs, run_lines, collapsed_sha256``.

    Words are what stands between ASCII white space. A run is a stretch of words that equal those one
    period before, as long as it can be, with the smallest such period, at least four periods and six words.
    ``runs`` lists ``start, period, length`` by start and then period, ``run_lines`` holds the same as text;
    ``collapsed_sha256`` is the digest of the text with only the first period of each run left, words joined by
    one blank. A null or blank text has no runs and an empty text's digest. Rows that repeat an id are
    judged one by one, an empty table gives an empty result, other columns are ignored.

    A document's tiles are solved where it is read, ``BATCH_WORDS`` words at a time; only fragments and the texts
    that have any travel on.
    """
    kind = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    # The checkpoint fixes the row numbers.
    solved = texts.mapInPandas(
        _explode_and_solve, f"row long, id {kind}, whole string, fragments {_FRAGMENTS}, text string"
    ).checkpoint()
    fragments = solved.where("text is not null").select("row", F.inline("fragments"))
    listed = F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    by_row = stitch(fragments).groupBy("row").agg(listed)
    none = F.expr("cast(array() as array<struct<start:int,period:int,length:int>>)")
    some = solved.where("text is not null").join(by_row, "row", "left").withColumn("runs", F.coalesce("runs", none))
    begins = F.transform("runs", lambda r: r["start"] + r["period"])
    ends = F.transform("runs", lambda r: r["start"] + r["length"])
    some = some.select("id", "runs", _digest_without("text", begins, ends).alias("collapsed_sha256"))
    rest = solved.where("text is null").select("id", none.alias("runs"), F.col("whole").alias("collapsed_sha256"))
    both = some.unionByName(rest)
    return both.select(F.col("id").alias(id_col), "runs", _lines(F.col("runs")).alias("run_lines"), "collapsed_sha256")
