"""Nearest vectors by how alike they order a set of pivots.

A few hundred pivots are drawn from a bounded sample. Every vector is represented by its nearest pivots in order, and
two vectors are alike when they rank the same pivots alike (the footrule distance over these places). The vectors are dealt
to shards of bounded size. A shard posts its vectors in one inverted file per pivot, with a weight that falls with the
pivot's place. A query adds up the files of its own pivots, which ranks the whole shard, and the best share of it is
compared by the exact distance. Queries go to every shard in blocks, and each shard
returns a query's ``k`` nearest only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
NEAREST_PIVOTS = 128
PIVOT_SAMPLE = 4096
SHARD_ROWS = 65_536
TASK_ROWS = 4096
SHORTLIST = 0.1
SHORTLIST_LEAST = 256

_FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def draw_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Up to ``pivots`` distinct vectors from a sample of ``PIVOT_SAMPLE`` rows, the same at every run."""
    order = F.xxhash64("id", "vector")
    rows = vectors.orderBy(order, "id").limit(PIVOT_SAMPLE).select("vector").collect()
    distinct = list(dict.fromkeys(tuple(r.vector) for r in rows))
    return np.array(distinct[:pivots], np.float64)


def pivot_weights(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """A row per vector: ``nearest`` for its first pivot, one less for each further place, zero beyond."""
    weights = np.zeros((len(vectors), len(pivots)), np.uint8)
    for at in range(0, len(vectors), 4096):
        squares = (pivots**2).sum(1) - 2 * vectors[at : at + 4096] @ pivots.T
        order = np.argsort(squares, axis=1, kind="stable")[:, :nearest]
        np.put_along_axis(weights[at : at + 4096], order, np.arange(nearest, 0, -1, dtype=np.uint8)[None], 1)
    return weights


class Shard:
    """The inverted files of a bounded number of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, nearest: int, shortlist: float):
        self.ids, self.vectors, self.shortlist = ids, vectors, shortlist
        # One contiguous file per pivot, with an entry for every vector: a list of members would be longer.
        self.files = np.ascontiguousarray(pivot_weights(vectors, pivots, nearest).T)

    def search(self, query_id: int, vector: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest of the shortlist, without the query's own row."""
        most = max(int(len(self.ids) * self.shortlist), SHORTLIST_LEAST, 2 * k)
        if most < len(self.ids):
            # Twice the sum of the smaller weights is what two footrule distances from the empty list save together.
            alike = np.zeros(len(self.ids), np.uint16)
            for pivot in np.flatnonzero(weights):
                alike += np.minimum(self.files[pivot], weights[pivot])
            # Vectors level with the last of the shortlist are all compared.
            some = np.flatnonzero(alike >= np.partition(alike, len(alike) - most)[len(alike) - most])
        else:
            some = np.arange(len(self.ids))
        some = some[self.ids[some] != query_id]
        distance = np.sqrt(((self.vectors[some] - vector) ** 2).sum(1))
        if len(some) > k:
            near = distance <= np.partition(distance, k - 1)[k - 1]
            some, distance = some[near], distance[near]
        best = np.lexsort((self.ids[some], distance))[:k]
        return self.ids[some[best]], distance[best]


def _searcher(pivots: np.ndarray, nearest: int, shortlist: float, k: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by shard, a shard's own vectors before the queries sent to it."""
        number, ids, vectors, shard = None, [], [], None
        for frame in frames:
            for (own, is_query), part in frame.groupby(["shard", "is_query"], sort=True):
                own_ids, own_vectors = part["id"].to_numpy(np.int64), np.stack(part["vector"].to_numpy()).astype(np.float64)
                if own != number:
                    number, ids, vectors, shard = own, [], [], None
                if not is_query:
                    ids.append(own_ids)
                    vectors.append(own_vectors)
                    continue
                if not ids:
                    continue
                if shard is None:
                    shard = Shard(np.concatenate(ids), np.concatenate(vectors), pivots, nearest, shortlist)
                weights = pivot_weights(own_vectors, pivots, nearest)
                found = [shard.search(int(q), v, w, k) for q, v, w in zip(own_ids, own_vectors, weights)]
                yield pd.DataFrame({
                    "query_id": np.repeat(own_ids, [len(f[0]) for f in found]),
                    "vec_id": np.concatenate([f[0] for f in found]),
                    "score": np.concatenate([f[1] for f in found]),
                })

    return search


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shortlist: float = SHORTLIST,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row that ``queries`` selects, the ``k`` nearest others found.

    ``score`` is the Euclidean distance in double precision, ``rank`` counts from 1, equal distances go to the smaller id. Vectors
    that are null or zero, hold a null or non-finite component, or have no id take no part; neither do those of another length
    than the longest. A query's id that repeats is asked once, with the smallest of its vectors, and none of its rows is found;
    other repeated rows are candidates of their own. Fewer candidates than ``k`` are all returned; an empty table gives an empty result. The search is
    approximate: ``shortlist`` is the share of every shard that is compared exactly.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"), F.col(vector_col).alias("stored"),
    )
    total, length = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    spark = vectors.sparkSession
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == length)
    pivots = draw_pivots(rows)
    tasks = min(spark.sparkContext.defaultParallelism, -(-total // TASK_ROWS))
    shards = max(tasks, -(-total // SHARD_ROWS))
    posted = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "id", F.col("stored").alias("vector"))
    asked = rows.where("asks").groupBy("id").agg(F.min("stored").alias("vector")).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "id", "vector"
    )
    dealt = posted.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "is_query")
    found = dealt.mapInPandas(_searcher(pivots, min(NEAREST_PIVOTS, len(pivots)), shortlist, k), _FOUND)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
