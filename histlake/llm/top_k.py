"""Exact top-k search by inner product over an index of pivots and distances.

One more coordinate gives all vectors the same length, so the largest inner products
belong to the smallest distances. Every vector is kept under its nearest pivot in a
ring of similar distance. For a query, the triangle inequality bounds the score of a
whole ring: the most promising ring is searched first, then only rings whose bound
reaches the k-th score found there.

Rings are stored in blocks of about BLOCK vectors, and queries too, so no task holds
a whole ring. Defined cases: vectors that are null, empty or hold null or non-finite
components take no part; shorter vectors count as ending in zeros; ties go to smaller
ids. Scores are exact for components of any size; one beyond 64 bits is given as the
nearest 64-bit number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histlake import session
from histlake.llm.rows import written

K = 10
SCALE = 1024
PIVOTS = 16
RINGS = 4
BLOCK = 4096
#: The largest score that is told apart from others while searching.
WIDEST = 10**38 - 1


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vec, each component x as floor(scale * x), for usable vectors, all as long as the longest."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = written(vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select("vec_id", whole.alias("vec")), "vectors")
    longest = rows.agg(F.max(F.size("vec"))).first()[0] or 0
    return rows.select("vec_id", F.concat("vec", F.array_repeat(F.lit(0).cast("bigint"), longest - F.size("vec"))).alias("vec"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    values = np.asarray(column.flatten(), dtype=np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


class Index:
    """Vectors (vec_id, vec) by nearest pivot and ring of distance."""

    def __init__(self, vectors: DataFrame):
        square = F.aggregate("vec", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
        self.longest = float(vectors.agg(F.max(square)).first()[0] or 0)
        drawn = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toArrow().column("vec").combine_chunks()
        self.pivots = self.lifted(matrix(drawn))
        rows = vectors.mapInArrow(self.keys(), "vec_id bigint, vec array<bigint>, pivot int, distance double")
        rows = written(rows, "vector-keys")
        shares = [i / RINGS for i in range(1, RINGS)]
        edges = rows.groupBy("pivot").agg(F.percentile_approx("distance", shares).alias("edges"))
        ring = F.size(F.filter("edges", lambda e: e < F.col("distance")))
        keyed = rows.join(F.broadcast(edges), "pivot").withColumn("ring", F.col("pivot") * RINGS + ring).drop("edges")
        stats = keyed.groupBy("ring").agg(F.first("pivot").alias("pivot"), F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("*").alias("n"))
        self.rings = stats.orderBy("ring").toPandas()
        block = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / BLOCK))
        placed = keyed.join(F.broadcast(stats.select("ring", "n")), "ring").select("ring", block.alias("block"), F.struct("vec_id", "vec").alias("row"))
        self.blocks = written(placed.groupBy("ring", "block").agg(F.collect_list("row").alias("rows")), "vector-blocks")

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with a coordinate more, all as long as the longest."""
        rest = np.maximum(self.longest - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def keys(self):
        pivots, lifted = self.pivots, self.lifted

        def run(batches):
            for batch in batches:
                if len(batch):
                    gaps = distances(lifted(matrix(batch.column("vec"))), pivots)
                    near = gaps.argmin(axis=1)
                    columns = [*batch.columns, pa.array(near.astype(np.int32)), pa.array(gaps[np.arange(len(near)), near])]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vec", "pivot", "distance"])

        return run

    def bounds(self, queries: DataFrame) -> DataFrame:
        """vec_id, vec, ring and bound, the highest score that a vector in the ring can have."""
        pivots, longest, rings = self.pivots, self.longest, self.rings

        def run(batches):
            for batch in batches:
                if len(batch):
                    vectors = matrix(batch.column("vec"))
                    away = distances(np.column_stack([vectors, np.zeros(len(vectors))]), pivots)[:, rings["pivot"]]
                    # Rounding errors grow with the numbers, so the margins do too.
                    size = (vectors**2).sum(axis=1)[:, None] + longest
                    gap = np.maximum(np.maximum(rings["low"].to_numpy() - away, away - rings["high"].to_numpy()) - 1e-3 - 1e-6 * np.sqrt(size), 0)
                    bound = (size - gap**2) / 2 + 1e-3 + 1e-12 * size
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bound.size + 1, bound.shape[1], dtype=np.int32)), pa.array(bound.ravel()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vec", "bounds"])

        return queries.select("vec_id", "vec").mapInArrow(run, "vec_id bigint, vec array<bigint>, bounds array<double>")

    def compare(self, visits: DataFrame, k: int) -> DataFrame:
        """The k best candidates of each visited block for visits of vec_id, vec and ring."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, self.rings["n"].sum() // (100 * BLOCK))))
        asked = visits.groupBy("ring", part.alias("part")).agg(F.collect_list(F.struct("vec_id", "vec")).alias("queries"))
        pairs = asked.join(self.blocks, "ring").select("queries", "rows").repartition(F.xxhash64("queries.vec_id", "rows.vec_id"))
        return pairs.mapInArrow(best_of(k), "query_id bigint, vec_id bigint, score decimal(38,0)")

    def search(self, queries: DataFrame, k: int = K) -> DataFrame:
        """query_id, rank, vec_id and score of the k best vectors for each query but itself."""
        numbers = F.array(*[F.lit(int(r)) for r in self.rings["ring"]]).cast("array<int>")
        bounds = written(self.bounds(queries), "query-bounds")
        first = F.array_position("bounds", F.array_max("bounds")).cast("int") - 1
        near = written(self.compare(bounds.select("vec_id", "vec", F.get(numbers, first).alias("ring")), k), "query-near")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        reached = near.withColumn("rank", place).where(f"rank = {k}").select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
        entry = F.posexplode("bounds").alias("at", "bound")
        others = bounds.join(reached, "vec_id", "left").select("vec_id", "vec", "reached", first.alias("first"), entry)
        others = others.where("at != first AND (reached IS NULL OR bound >= reached)").select("vec_id", "vec", F.get(numbers, F.col("at")).alias("ring"))
        return near.unionByName(self.compare(others, k)).withColumn("rank", place).where(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", F.least(F.greatest("score", F.lit(-(1 << 63))), F.lit((1 << 63) - 1)).cast("bigint").alias("score")
        )


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def products(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, int]:
    """All inner products of two columns of vectors, exact, and a number below all of them."""
    a, b = (np.asarray(x.flatten()).reshape(len(x), -1) for x in (a, b))
    most = largest(a) * largest(b) * a.shape[1]
    # Doubles and 64-bit integers are exact up to their size; beyond it Python's own are used.
    kind = np.float64 if most < 1 << 53 else np.int64 if most < 1 << 62 else object
    return a.astype(kind) @ b.astype(kind).T, -most - 1


def best_of(k: int):
    """Scores pairs of a block of queries and a block of vectors."""

    def run(batches):
        for batch in batches:
            for queries, rows in zip(batch.column("queries"), batch.column("rows")):
                asked, there = queries.values, rows.values
                ids, own = np.asarray(there.field("vec_id")), np.asarray(asked.field("vec_id"))
                order = np.argsort(ids)
                ids = ids[order]
                score, lowest = products(asked.field("vec"), there.field("vec").take(pa.array(order)))
                score[own[:, None] == ids] = lowest
                best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(score, best, axis=1).ravel()
                real = found > lowest
                scores = pa.array([min(max(int(s), -WIDEST), WIDEST) for s in found[real]], pa.decimal128(38, 0))
                columns = [pa.array(np.repeat(own, best.shape[1])[real]), pa.array(ids[best].ravel()[real]), scores]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth of them."""
    session.prepare(spark)
    vectors = quantised(session.table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    queries = vectors.where("vec_id % 100 = 0")
    if vectors.isEmpty():
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return Index(vectors).search(queries)
