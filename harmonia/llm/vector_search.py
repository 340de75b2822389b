"""Exact top-k search by inner product: MaxScore over the dimensions of integer vectors.

A query's terms are its dimensions. Each has an upper bound of what it can add within a shard. Terms
are taken from the highest bound down: rows that only the remaining, non-essential terms could
lift never enter, and rows stay in play only while their partial score and the remaining bounds
reach the query's k-th best score. Shards are merged by score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harmonia.llm.staging import stored

# Rows of a shard and queries of a block: what one task holds at a time.
SHARD_ROWS, BLOCK_QUERIES = 32_768, 4_096
_STEP = 8


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, padded with zeros; floats are exact up to 2**53, beyond it integers are used."""
    out = np.zeros((len(vectors), width), np.int64)
    for k, vector in enumerate(vectors):
        out[k, :len(vector)] = vector
    return out


def shard_top_k(rows: np.ndarray, ids: np.ndarray, keys: np.ndarray, query: np.ndarray, key: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best rows for one query, ties to smaller ids.

    ``rows`` is (dimension, row); ``keys`` tells the query's own row apart.
    """
    bound = np.maximum(query * rows.min(axis=1), query * rows.max(axis=1))
    terms = np.argsort(-np.abs(bound), kind="stable")
    rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)
    alive = np.flatnonzero(keys != key)
    if len(alive) <= k:
        scores = query @ rows[:, alive]
    else:
        # The scores of any k rows bound the k-th best from below.
        probe = alive[np.argpartition(-(query[terms[:_STEP]] @ rows[terms[:_STEP]])[alive], k - 1)[:k]]
        least = (query @ rows[:, probe]).min()
        scores = np.zeros(len(alive), rows.dtype)
        for at in range(0, len(terms), _STEP):
            part = terms[at:at + _STEP]
            scores += query[part] @ (rows[part] if len(alive) > 0.9 * rows.shape[1] and len(alive) == rows.shape[1] else rows[np.ix_(part, alive)])
            kept = scores + rest[min(at + _STEP, len(terms))] >= least
            if not kept.all():
                alive, scores = alive[kept], scores[kept]
    best = np.lexsort((ids[alive], -scores))[:k]
    return alive[best], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of highest score for every query row: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)`` and the score is their inner product. A row is a query if
    ``is_query`` holds, and never its own result; equal scores go to the smaller id. Rows without a
    vector, or with NULL or non-finite components, take no part; of vectors of unequal length, missing
    components count as 0. Repeated rows are rows of their own.
    """
    usable = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = stored(vectors.where(usable).select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
                                               F.coalesce(is_query, F.lit(False)).alias("asks"), numbers.alias("vector")), "vectors")
    sizes = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    shards, blocks, width = -(-sizes[0] // SHARD_ROWS) or 1, -(-sizes[1] // BLOCK_QUERIES) or 1, sizes[2] or 1
    part = lambda n: F.pmod(F.xxhash64("row"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    held = rows.select("row", "id", "vector", part(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("asks").select("row", "id", "vector", part(blocks).alias("block"), every(shards).alias("shard"))
    id_type = vectors.schema[key].dataType.simpleString()

    def search(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(queries):
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []})
        data, wanted = _matrix(shard["vector"], width).T, _matrix(queries["vector"], width)
        if float(np.abs(data).max()) * float(np.abs(wanted).max()) * width < 2**53:
            data, wanted = data.astype(np.float64), wanted.astype(np.float64)
        data = np.ascontiguousarray(data)
        ids, keys, found = shard["id"].to_numpy(), shard["row"].to_numpy(), []
        for row, name, query in zip(queries["row"], queries["id"], wanted, strict=True):
            at, scores = shard_top_k(data, ids, keys, query, row, k)
            found.append(pd.DataFrame({"row": row, "query_id": name, "vec_id": ids[at], "score": scores.astype(np.int64)}))
        return pd.concat(found)

    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, f"row long, query_id {id_type}, vec_id {id_type}, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
