"""Exact top-k search by inner product: branch and bound over vertically stored vectors.

Candidates are dealt into slabs of bounded size by a hash of their id, queries into blocks of
bounded size; every slab meets every query block in one task. Within a task the slab is stored by
dimension. A query adds up its scores one block of dimensions at a time, over the candidates still
alive. What a candidate can still gain is at most the product of the two remaining lengths
(Cauchy-Schwarz); candidates whose bound falls below the k-th best score known so far are dropped
and the survivors compacted. Each slab returns its k best per query, and a ranked window merges
them. Results are exact: a candidate is dropped only when it cannot reach the k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Vectors of a slab and queries of a block: what one task holds at once.
SLAB_VECTORS = 2048
BLOCK_QUERIES = 8192
#: Dimensions added between two rounds of pruning.
DIMENSION_BLOCK = 16


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """(vec_id, v): ``floor(scale * x)`` of each component, taken as double.

    Null vectors and vectors with a null, NaN or infinite component are left out, as are rows
    without an id.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(v, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long")).alias("v"),
    )


def _by_dimension(column: pd.Series, width: int) -> np.ndarray:
    """One row per dimension, one column per vector; shorter vectors end in zeros."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return np.ascontiguousarray(out.T)


def slab_top_k(ids: np.ndarray, slab: np.ndarray, query: np.ndarray, own_id: int, k: int,
               left: np.ndarray, step: int = DIMENSION_BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates of one slab, ties to the smaller id.

    ``slab`` is stored by dimension; ``left[b]`` holds each candidate's length over the dimensions
    from block b on.
    """
    alive = np.flatnonzero(ids != own_id)
    score = np.zeros(len(alive))
    floor = -np.inf
    for b, at in enumerate(range(0, len(query), step)):
        if b:
            reach = score + np.sqrt(np.dot(query[at:], query[at:])) * left[b][alive]
            stays = reach > floor - 0.5  # scores are whole numbers
            alive, score = alive[stays], score[stays]
        part = slab[at : at + step]
        score = score + query[at : at + step] @ (part if len(alive) == part.shape[1] else part[:, alive])
        if b == 0 and len(alive) > k:
            likely = alive[np.argpartition(-score, k - 1)[:k]]
            floor = (query @ slab[:, likely]).min()
    if len(alive) > k:
        kth = -np.partition(-score, k - 1)[k - 1]
        stays = score >= kth
        alive, score = alive[stays], score[stays]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive][best], score[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best other vectors of each query by inner product: query_id, rank, vec_id, score.

    Both inputs have (vec_id long, v array<long>), as ``whole_vectors`` gives them. Fewer than k
    rows come back where fewer candidates exist; ties go to the smaller vec_id. A vector never
    matches a query of its own id. A query id stored more than once is asked once, with the least of its
    vectors; candidates stored more than once each take a place. Missing trailing components count as zero. Scores must stay
    below 2**53, where sums of whole numbers are exact.
    """
    size = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    asked = queries.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    slabs, blocks = -(-size[0] // SLAB_VECTORS) or 1, -(-asked[0] // BLOCK_QUERIES) or 1
    width = max(size[1] or 0, asked[1] or 0, 1)

    def search(cands: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if asks["vec_id"].duplicated().any():
            asks = asks.iloc[sorted(range(len(asks)), key=lambda i: tuple(asks["v"].iloc[i]))].drop_duplicates("vec_id")
        if len(cands) and len(asks):
            ids = cands["vec_id"].to_numpy()
            slab, wanted = _by_dimension(cands["v"], width), _by_dimension(asks["v"], width)
            order = np.argsort(-(slab**2).sum(axis=1), kind="stable")  # heavy dimensions first
            slab, wanted = slab[order], wanted[order]
            left = [np.sqrt((slab[at:] ** 2).sum(axis=0)) for at in range(0, width, DIMENSION_BLOCK)]
            for own, query in zip(asks["vec_id"].to_numpy(), wanted.T):
                near, score = slab_top_k(ids, slab, np.ascontiguousarray(query), own, k, left)
                found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": score.astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    def dealt(df: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        """Each row once for every slab or block of the other side."""
        return df.select(
            "vec_id", "v",
            F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))).alias(other),
        ).repartition(slabs * blocks, "slab", "block")

    left = dealt(vectors, "slab", slabs, "block", blocks).groupBy("slab", "block")
    right = dealt(queries, "block", blocks, "slab", slabs).groupBy("slab", "block")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
