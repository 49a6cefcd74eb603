"""Exact top-k search by inner product over an inverted index.

Every dimension and sign is a term, and its posting list holds the vectors
whose component has that sign. For a query, a term's bound is the most that it
can add to a score. Terms are taken from the largest bound down until the
others together cannot lift a vector over the k-th best score so far: those
are essential, and only vectors in their posting lists are candidates. The
remaining terms are probed for the candidates that can still compete.

Queries are a stated set, cut into blocks, and so is the index. Every task
searches one block of vectors for one block of queries, shard by shard, and
the best answers of all tasks are merged. Both blocks have a bounded size and
reach the task through a shuffle, so neither set is ever held in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 5
SCALE = 256
SHARD_ROWS = 4096
INDEX_BLOCK = 16_384
QUERY_BLOCK = 16_384

_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows, shorter ones filled with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.diff(column.offsets.to_numpy()).astype(np.int64) if len(column) else np.zeros(0, dtype=np.int64)
    out = np.zeros((len(column), int(lengths.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


class Shard:
    """Posting lists of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        self.positive = [np.flatnonzero(c > 0) for c in self.columns]
        self.negative = [np.flatnonzero(c < 0) for c in self.columns]
        self.most = self.columns.max(axis=1, initial=0)
        self.least = self.columns.min(axis=1, initial=0)

    def search(self, query_id: int, query: np.ndarray, top: int, threshold: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the vectors that can be among the ``top`` best, given the k-th best score so far."""
        weights = query[: len(self.columns)]
        bounds = np.maximum(weights * self.most[: len(weights)], weights * self.least[: len(weights)])
        terms = np.flatnonzero(weights)
        terms = terms[np.argsort(-bounds[terms], kind="stable")]
        others = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)
        essential = len(terms) if threshold is None else int(np.argmax(others < threshold)) if (others < threshold).any() else len(terms)
        scores = np.zeros(len(self.ids), dtype=np.int64)
        seen = np.zeros(len(self.ids), dtype=bool)
        for term in terms[:essential]:
            weight = weights[term]
            seen[self.positive[term] if weight > 0 else self.negative[term]] = True
            scores += weight * self.columns[term]
        if threshold is None or others[essential] >= threshold:
            seen[:] = True
        alive = np.flatnonzero(seen & (self.ids != query_id))
        scores = scores[alive]
        for place in range(essential, len(terms)):
            fit = scores + others[place] >= threshold
            alive, scores = alive[fit], scores[fit]
            if not len(alive):
                break
            scores = scores + weights[terms[place]] * self.columns[terms[place]][alive]
        best = np.lexsort((self.ids[alive], -scores))[:top]
        return scores[best], self.ids[alive][best]


def _whole(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part."""
    usable = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    return vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"),
    )


def _search_block(vectors: pa.Table, queries: pa.Table, top: int, shard_rows: int) -> pa.Table:
    """The ``top`` best of a block of vectors for each query of a block."""
    if not (vectors.num_rows and queries.num_rows):
        return pa.table({name: pa.array([], type=pa.int64()) for name in ("query_id", "vec_id", "score")})
    query_ids = queries.column("vec_id").to_numpy()
    weights = _matrix(queries.column("vector").combine_chunks())
    best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(query_ids)
    for begin in range(0, vectors.num_rows, shard_rows):
        part = vectors.slice(begin, shard_rows)
        shard = Shard(part.column("vec_id").to_numpy(), _matrix(part.column("vector").combine_chunks()))
        for i, (query_id, query) in enumerate(zip(query_ids, weights)):
            scores, ids = best[i]
            more, new = shard.search(query_id, query, top, int(scores[-1]) if len(scores) == top else None)
            if len(new):
                scores, ids = np.append(scores, more), np.append(ids, new)
                order = np.lexsort((ids, -scores))[:top]
                best[i] = scores[order], ids[order]
    found = np.repeat(query_ids, [len(ids) for _, ids in best])
    return pa.table({"query_id": found, "vec_id": np.concatenate([ids for _, ids in best]), "score": np.concatenate([scores for scores, _ in best])})


def top_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` vectors with the highest inner product for each query.

    A query's own vec_id is no match for it; ties go to the smaller vec_id; a
    query with fewer candidates has fewer rows. Components count as the floor
    of 256 times their value. Vectors that are NULL or hold a NULL or
    non-finite component take no part, nor do those without a vec_id, missing
    trailing components count as 0, and empty tables give no rows. A repeated
    vec_id is matched row by row and asked once.
    """
    indexed, asked = (_whole(v.where(F.col("vec_id").isNotNull())) for v in (vectors, queries))
    asked = asked.dropDuplicates(["vec_id"])
    index_blocks, query_blocks = max(1, -(-indexed.count() // INDEX_BLOCK)), max(1, -(-asked.count() // QUERY_BLOCK))

    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    shard_rows = SHARD_ROWS
    cells = ["index_block", "query_block"]
    left = indexed.withColumn("index_block", block(index_blocks)).withColumn("query_block", every(query_blocks)).groupBy(*cells)
    right = asked.withColumn("query_block", block(query_blocks)).withColumn("index_block", every(index_blocks)).groupBy(*cells)

    def search(some: pa.Table, questions: pa.Table) -> pa.Table:
        return _search_block(some, questions, top, shard_rows)

    found = left.cogroup(right).applyInArrow(search, _FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
