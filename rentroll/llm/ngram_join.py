"""Near-duplicate join on word shingles with parity sketches.

Documents link when the Jaccard similarity of their sets of five-word shingles reaches 0.75.

*Sketch.* The hash range is cut into blocks, and the 64-bit hashes of the shingles in a block are
XORed into one word. A shingle that only one of two documents has changes at most one word, so
the number of differing words never exceeds the symmetric difference of the sets, and two linked
documents must agree in the remaining words.

*Join.* Linked sets differ in size by a third at most. Sizes are cut into bands of ratio 4/3, and
each pair of neighbouring bands has its own blocks, wide enough for about four shingles. Documents
are joined on equal words. Up to 57 words per document and pair of bands are used: a pair just at the
threshold agrees in each with a probability of a third at least. It thus agrees in four or more but for one
case in a million, and far more surely if it is more similar, so every document may leave out its three most
frequent words, which are those of passages that many documents share. Sets below 171 shingles are
joined on single shingles instead, the rarest quarter of each set, which misses nothing. Two sets whose
first common shingle comes late have too few left to link: no pair is formed then. This holds for most
documents that have only a frequent passage in common.

*Verify.* Equal sets are one class from the start. Within a group of equal words every class is
first compared with one of them only, the one that shares the most words. What is left are classes that share a word with one of another component. Large
families of copies that were edited too much to link would make very many pairs here, so these classes alone, a few
percent of all, are joined once more on their shingles: each on its rarest quarter. Linked sets always have one of
these in common, while the edits that keep a family apart are rare shingles that no other set has. Parity bits,
whose Hamming distance is another lower bound of the symmetric difference, rule most false pairs out; the others
are decided by an exact count of common shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentroll.functions.components import connected_components
from rentroll.llm.shingles import mix, shingle_set
from rentroll.sources.sink import short_lived_shuffles, small_batches

PERCENT = 75
RATIO = 4 / 3
SMALL = 128
BLOCK = 4.0
BLOCKS_USED = 57
FREQUENT = 3
BROADCAST_ROWS = 1_000_000
ROWS_HELD = 500_000
_SINGLE = 2


def _keys(shingles: np.ndarray) -> np.ndarray:
    """The join keys of one set: a mixed hash of band, block and the XOR of the block.

    The last two bits tell single shingles from the words of the lower and the upper pair of bands.
    """
    n = len(shingles)
    found = [mix(shingles) >> np.uint64(2) << np.uint64(2) | np.uint64(_SINGLE)] if n < SMALL * RATIO else []
    if n >= SMALL:
        band = int(np.floor(np.log(n / SMALL) / np.log(RATIO)))
        for pair in (band - 1, band):
            if pair < 0:
                continue
            blocks = int(SMALL * RATIO ** (pair + 2) / BLOCK)
            used = shingles[: np.searchsorted(shingles, np.uint64(min(2**64 - 1, 2**64 * BLOCKS_USED // blocks)))]
            if not len(used):
                continue
            at = (used >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            words = np.bitwise_xor.reduceat(used, first)
            keys = mix(words + mix(at[first] + np.uint64((pair + 1) << 40)))
            found.append(keys >> np.uint64(2) << np.uint64(2) | np.uint64(pair % 2))
    return np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)


_CLASS = [T.StructField(name, T.LongType()) for name in ("n", "x", "s")]
_SKETCH = T.StructType([*_CLASS, T.StructField("bits", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))])


def _bits(shingles: np.ndarray) -> bytes:
    """Parity bits: each shingle flips one of 64, 128, 256, ... bits, at least as many as shingles."""
    size = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


@F.pandas_udf(T.BooleanType())
def _may_link(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
    """Whether the differing bits leave room for the similarity of linked sets."""
    out = []
    for x, y, both in zip(a, b, sizes):
        p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        while len(p) > len(q):
            p = p[: len(p) // 2] ^ p[len(p) // 2 :]
        while len(q) > len(p):
            q = q[: len(q) // 2] ^ q[len(q) // 2 :]
        out.append(int(np.bitwise_count(p ^ q).sum()) * (100 + PERCENT) <= (100 - PERCENT) * both)
    return pd.Series(out, dtype=bool)


def _class(h: np.ndarray) -> tuple[int, int, int]:
    """Size, XOR and a mixed sum of a set: equal for equal sets, and for others but by a chance of 2^-128."""
    if not len(h):
        return 0, 0, 0
    total = mix(h ^ np.uint64(0x5555555555555555)).sum()
    return len(h), int(np.bitwise_xor.reduce(h).view(np.int64)), int(total.view(np.int64))


@F.pandas_udf(_SKETCH)
def _sketch(texts: pd.Series) -> pd.DataFrame:
    sets = map(shingle_set, texts)
    rows = [(*_class(h), _bits(h) if len(h) else b"", _keys(h) if len(h) else []) for h in sets]
    return pd.DataFrame(rows, columns=_SKETCH.names)


def _shingle_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingles of each text that belongs to the class beside it; few at a time, as they take more room than the text."""
    for frame in frames:
        rows, held = [], 0
        for rep, n, x, s, text in frame.itertuples(index=False):
            h = shingle_set(text)
            # Rows that repeat an id have other texts too.
            if _class(h) == (n, x, s):
                rows.append((rep, n, h.tobytes()))
                held += n
            if held >= ROWS_HELD:
                yield pd.DataFrame(rows, columns=["rep", "n", "shingles"])
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=["rep", "n", "shingles"])


def _explode_shingles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        step = max(1, ROWS_HELD // int(frame["n"].max())) if len(frame) else 1
        for at in range(0, len(frame), step):
            part = frame.iloc[at : at + step]
            each = part.loc[part.index.repeat(part["n"]), ["rep", "n", "c"]]
            yield each.assign(shingle=np.frombuffer(b"".join(part["shingles"]), np.int64))


@F.pandas_udf(T.BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        p, q = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
        common = int((q[np.minimum(np.searchsorted(q, p), len(q) - 1)] == p).sum())
        out.append(100 * common >= PERCENT * (len(p) + len(q) - common))
    return pd.Series(out, dtype=bool)


def _verify(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """The linked pairs: the bit sketches rule most others out before whole sets are compared."""
    pairs = pairs.join(sketches.select(F.col("rep").alias("a"), F.col("n").alias("n"), F.col("bits").alias("p")), "a")
    pairs = pairs.join(sketches.select(F.col("rep").alias("b"), F.col("n").alias("m"), F.col("bits").alias("q")), "b")
    pairs = pairs.where(_may_link("p", "q", F.col("n") + F.col("m"))).select("a", "b")
    left = pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("p")), "a")
    both = left.join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("q")), "b")
    return both.where(_linked("p", "q")).select("a", "b")


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """``shingle, rep, n, c, left, lo``: of each set, the rarest quarter of shingles, those that linked sets must share.

    ``sets`` has ``rep, n, c, shingles``; only shingles that several components ``c`` have, the smallest of them ``lo``, are
    returned. ``left`` counts a set's shingles from this one on.
    """
    each = sets.select("rep", "n", "c", "shingles").mapInPandas(_explode_shingles, "rep long, n int, c long, shingle long")
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("df"), F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo < hi")
    own = Window.partitionBy("rep")
    ranked = (
        each.join(shared.drop("hi"), "shingle")
        .withColumn("held", F.count(F.lit(1)).over(own))
        .withColumn("place", F.row_number().over(own.orderBy("df", "shingle")))
    )
    # Shingles of one component alone come first in the order of rarity.
    first = ranked.where(f"n - held + place <= n - ceil(n * {PERCENT} / 100) + 1")
    return first.select("shingle", "rep", "n", "c", "lo", F.expr("held - place + 1").alias("left"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept, text_hash)`` per input row.

    ``component_id`` is the smallest id that a document reaches over links, itself included. Exactly one row of every
    component is ``kept``, one with that id; ``text_hash`` (xxhash64, a null text as empty) tells rows that repeat an id
    apart. A text without words, an empty or a null one has no shingles and links with nothing; a text of
    fewer than five words is one shingle. Rows that repeat an id are judged by their own texts.
    Rows with a null id are left out; an empty table gives an empty result. Other columns are
    ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("t"))
    with short_lived_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        return _components(texts).withColumnRenamed("id", id_col)


def _components(texts: DataFrame) -> DataFrame:
    """The result of ``near_duplicates`` for texts ``id, t``."""
    # The checkpoint fixes the row numbers. A class of equal sets is named by the row of its smallest id.
    tagged = texts.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("at"), F.xxhash64(F.coalesce("t", F.lit(""))).alias("text_hash"), _sketch("t").alias("k"))
    sketched = tagged.select("at", "text_hash", "k.*").checkpoint()
    kinds = (
        sketched.where("n > 0").groupBy("n", "x", "s")
        .agg(F.min("at").alias("at"), F.first("bits").alias("bits"), F.first("keys").alias("keys"))
        .withColumn("rep", F.col("at.row"))
    )
    keyed = kinds.select("rep", F.explode("keys").alias("key"))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    shared = keyed.join(counts, "key")
    # The single shingles that no other set has are the rarest; what is left of the quarter goes to the
    # rarest shared ones. Of words, the most frequent ones go.
    own = Window.partitionBy("rep", "kind")
    ranked = (
        shared.join(kinds.select("rep", "n"), "rep")
        .withColumn("kind", F.col("key").bitwiseAND(3))
        .withColumn("held", F.count(F.lit(1)).over(own))
        .withColumn("place", F.row_number().over(own.orderBy("df", "key")))
    )
    hits = ranked.where(F.expr(f"""
        if(kind = {_SINGLE}, n - held + place <= n - ceil(n * {PERCENT} / 100) + 1, place <= held - {FREQUENT})
    """)).select("key", "rep", "n", "held", F.when(F.col("kind") == _SINGLE, F.expr("held - place + 1")).otherwise(F.col("n")).alias("left"))
    hits = hits.checkpoint()

    sketches = kinds.select("rep", "at", "n", "x", "s", "bits").join(hits.select("rep").distinct(), "rep", "left_semi").checkpoint()
    involved = sketches.select("rep", F.col("at.id").alias("id"), "n", "x", "s")
    if sketches.count() <= BROADCAST_ROWS:
        involved = F.broadcast(involved)
    sets = (
        texts.join(involved, "id").select("rep", "n", "x", "s", "t")
        .mapInPandas(_shingle_sets, "rep long, n long, shingles binary").dropDuplicates(["rep"]).checkpoint()
    )
    # ``left`` counts the shingles from the key on: at the first common key it bounds what two sets share.
    fits = F.expr(f"{100 + PERCENT} * least(left, left2) >= {PERCENT} * (n + m)")
    # The centre of a family shares the most with others; an outlier would link with few.
    pivots = hits.groupBy("key").agg(F.max(F.struct("held", "rep", "n", "left")).alias("p"))
    stars = (
        hits.join(pivots, "key")
        .select(F.col("rep").alias("a"), "n", "left", F.col("p.rep").alias("b"), F.col("p.n").alias("m"), F.col("p.left").alias("left2"))
        .where((F.col("a") != F.col("b")) & fits)
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    links = _verify(stars, sketches, sets).checkpoint()
    grouped = connected_components(links)

    placed = hits.join(grouped.withColumnRenamed("node", "rep"), "rep", "left").select(
        "key", "rep", "n", "left", F.coalesce("component", "rep").alias("c")
    )
    # The smaller set of a linked pair has at least this much left at the first common key.
    early = F.expr(f"{100 + PERCENT} * left >= {2 * PERCENT} * n")
    open_keys = (
        placed.groupBy("key").agg(F.min("c").alias("lo"), F.max("c").alias("hi"), F.max(early).alias("early"))
        .where("lo < hi and early").select("key")
    )
    unsettled = placed.join(open_keys, "key", "left_semi").select("rep", "c").distinct()
    rest = _rarest_shingles(sets.join(unsettled, "rep")).checkpoint()
    # Of two components at least one is not the smallest, so members of that one never meet each other.
    others = rest.where("c <> lo").select(
        "shingle", F.col("rep").alias("rep2"), F.col("n").alias("m"), F.col("left").alias("left2"), F.col("c").alias("d")
    )
    pairs = rest.join(others, "shingle").where(F.expr("c <> d and (c = lo or rep < rep2)") & fits).select(
        F.greatest("rep", "rep2").alias("a"), F.least("rep", "rep2").alias("b")
    )
    missing = _verify(pairs.distinct().join(stars, ["a", "b"], "left_anti"), sketches, sets).checkpoint()
    if not missing.isEmpty():
        grouped = connected_components(links.unionAll(missing))

    grouped = grouped.withColumnRenamed("node", "rep")
    smallest = grouped.join(sketches.select("rep", "at"), "rep").groupBy("component").agg(F.min("at").alias("least"))
    named = kinds.select("n", "x", "s", "rep", "at").join(grouped.join(smallest, "component"), "rep", "left")
    named = named.select("n", "x", "s", F.coalesce("least", "at").alias("least"))
    members = sketched.select("at", "text_hash", "n", "x", "s").join(named, ["n", "x", "s"], "left")
    least = F.coalesce("least", "at")
    return members.select(
        "at.id", F.col("n").alias("n_shingles"), least["id"].alias("component_id"),
        (F.col("at") == least).alias("kept"), "text_hash",
    )
