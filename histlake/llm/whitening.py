"""Whitening of embeddings over distinct vectors.

Every entry c of a vector becomes the whole number floor(scale * c), so equal vectors
are exactly equal and sums are exact. Identical vectors are grouped first: the fit then
reads each distinct vector once, weighted by one or by its number of copies, and each is
whitened once; a join on its digest brings the result back to all copies. The covariance
is a weighted product of centred blocks, added up over tasks; only its square, one side
for each dimension, reaches the driver.

Defined cases: vectors that are null, empty or hold null or non-finite entries are left
out; vectors of each length are whitened among themselves; entries too large for 62 bits
count as the largest such number; components without variance have no whitened value;
deviations beyond 64 bits are null; repeated rows are all returned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histlake import session
from histlake.llm.rows import written

SCALE = 256
COMPONENTS = 4
LARGEST = 1 << 62

#: Fit weights of a distinct vector: one, or its number of copies.
ONCE = "1L"
COPIES = "copies"


@dataclass
class Axes:
    """What vectors of one length are centred and projected with."""

    weight: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    #: Largest entry of the whitened covariance minus the identity, measured after whitening.
    error: float | None = None


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and x, the usable vectors as packed 64-bit whole numbers."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where((F.size("embedding") > 0) & finite)

    def pack(batches):
        for batch in batches:
            lists = batch.column("embedding")
            x = np.clip(np.floor(np.asarray(lists.flatten()) * scale), -LARGEST, LARGEST).astype("<i8")
            ends = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))]).astype(np.int64) * 8
            packed = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(x)])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed.cast(pa.binary())], ["vec_id", "x"])

    return usable.mapInArrow(pack, "vec_id bigint, x binary")


def key_of(x: str = "x") -> Column:
    return F.unhex(F.md5(x))


def blocks(batch: pa.RecordBatch):
    """Yields length, row numbers and the matrix of vectors for each length of vector in a batch."""
    packed = batch.column("x")
    sizes = np.asarray(pc.binary_length(packed)) // 8
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield int(size), rows, np.frombuffer(b"".join(packed.take(pa.array(rows)).to_pylist()), "<i8").reshape(len(rows), size)


def exact(x: np.ndarray, factor: int) -> np.ndarray:
    """`x` in a type whose products with numbers up to `factor` cannot overflow."""
    return x if int(np.abs(x).max(initial=0)) * int(factor) < LARGEST else x.astype(object)


def totals(batches):
    """Weight and sum by length of vector and dimension, one row each for a task."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for size, rows, x in blocks(batch):
            weight = np.asarray(batch.column("weight"))[rows]
            n, sums = found.get(size, (0, np.zeros(size, object)))
            found[size] = n + int(weight.sum()), sums + (exact(x, weight.sum()) * weight[:, None]).sum(axis=0)
    for size, (n, sums) in found.items():
        columns = [pa.array([v] * size, t) for v, t in ((size, pa.int32()), (n, pa.int64()))]
        wide = pa.array([int(s) for s in sums], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([columns[0], pa.array(np.arange(size, dtype=np.int32)), columns[1], wide], ["size", "i", "n", "total"])


def deviations(x: np.ndarray, axes: Axes) -> np.ndarray:
    """n * x - S, exactly."""
    return exact(x, 2 * axes.weight) * axes.weight - axes.sums


def scatter(axes: dict[int, Axes]):
    """The weighted product of centred vectors, row by row, added up over a task."""

    def run(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows, x in blocks(batch):
                centred = deviations(x, axes[size]).astype(float) / axes[size].weight
                weight = np.asarray(batch.column("weight"))[rows]
                found[size] = found.get(size, 0) + (centred * weight[:, None]).T @ centred
        for size, square in found.items():
            columns = [pa.array([size] * size, pa.int32()), pa.array(np.arange(size, dtype=np.int32)), pa.array(list(square), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "i", "products"])

    return run


def fit(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Axes]:
    """Axes by length of vector for a table of x and weight."""
    axes: dict[int, Axes] = {}
    sums = distinct.mapInArrow(totals, "size int, i int, n bigint, total decimal(38,0)").groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rows = sums.orderBy("size", "i").collect()
    for size in {r["size"] for r in rows}:
        own = [r for r in rows if r["size"] == size]
        total = np.array([int(r["total"]) for r in own], object)
        small = all(abs(t) < LARGEST for t in total)
        axes[size] = Axes(own[0]["n"], total.astype(np.int64) if small else total, np.zeros((size, 0)), np.zeros(0))
    products = distinct.mapInArrow(scatter(axes), "size int, i int, products array<double>").select("size", "i", F.posexplode("products").alias("j", "product"))
    square = products.groupBy("size", "i", "j").agg(F.sum("product").alias("product")).toPandas()
    for size, own in square.groupby("size"):
        covariance = np.zeros((size, size))
        covariance[own["i"], own["j"]] = own["product"] / axes[size].weight
        values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
        first = np.argsort(-values)[:components]
        varied = values[first] > np.finfo(float).eps * size * values.max()
        axes[size].projection = vectors[:, first] / np.sqrt(np.where(varied, values[first], np.nan))
        axes[size].explained = np.maximum(values[first], 0) / (np.trace(covariance) or 1)
    return axes


def whitened(axes: dict[int, Axes]):
    """Each distinct vector projected on the axes, with its squared deviation from the mean, n squared times."""

    def run(batches):
        for batch in batches:
            for size, rows, x in blocks(batch):
                own = axes[size]
                away = deviations(x, own)
                squares = (exact(away, size * int(np.abs(away).max(initial=0))) ** 2).sum(axis=1)
                values = (away.astype(float) / own.weight) @ own.projection
                values = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel(), from_pandas=True))
                kept = pa.array(rows)
                columns = [batch.column("key").take(kept), batch.column("weight").take(kept), pa.array([size] * len(rows), pa.int32())]
                columns += [pa.array([int(s) if s < 1 << 63 else None for s in squares], pa.int64()), values]
                yield pa.RecordBatch.from_arrays(columns, ["key", "weight", "size", "deviation", "whitened"])

    return run


def measure(table: DataFrame, axes: dict[int, Axes], components: int) -> None:
    """Sets the error of the axes from the covariance of the whitened vectors."""
    z = [F.get("whitened", F.lit(k)) for k in range(components)]
    means = [F.sum(F.col("weight") * z[k]).alias(f"m{k}") for k in range(components)]
    squares = [F.sum(F.col("weight") * z[k] * z[j]).alias(f"s{k}_{j}") for k in range(components) for j in range(k + 1)]
    for r in table.groupBy("size").agg(*means, *squares).collect():
        own = axes[r["size"]]
        mean = [None if r[f"m{k}"] is None else r[f"m{k}"] / own.weight for k in range(components)]
        pairs = [(k, j) for k in range(components) for j in range(k + 1) if mean[k] is not None]
        own.error = max((abs(r[f"s{k}_{j}"] / own.weight - mean[k] * mean[j] - (k == j)) for k, j in pairs), default=None)


def by_size(axes: dict[int, Axes], value, kind: str) -> Column:
    """A value of the axes for the length in the column size."""
    found = F.lit(None)
    for size, own in axes.items():
        found = F.when(F.col("size") == size, F.lit(value(own))).otherwise(found)
    return found.cast(kind)


def whiten(vectors: DataFrame, weight: str = ONCE, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """vec_id, whitened (an array, one value for each component), deviation, n, explained and identity_error of every usable vector.

    `weight` is ONCE or COPIES, n the sum of all weights; deviation is the sum over all
    dimensions of (n * x - S)^2 with S the weighted sum.
    """
    distinct = whole_vectors(vectors, scale).groupBy("x").agg(F.count("*").alias("copies"))
    distinct = written(distinct.select(key_of().alias("key"), "x", F.expr(weight).alias("weight")), "whitening-distinct")
    axes = fit(distinct, components)
    kind = "key binary, weight bigint, size int, deviation bigint, whitened array<double>"
    table = written(distinct.mapInArrow(whitened(axes), kind), "whitening-values")
    measure(table, axes, components)
    found = whole_vectors(vectors, scale).select("vec_id", key_of().alias("key")).join(table, "key")
    return found.select(
        "vec_id",
        "whitened",
        "deviation",
        by_size(axes, lambda a: a.weight, "bigint").alias("n"),
        by_size(axes, lambda a: a.explained.tolist(), "array<double>").alias("explained"),
        by_size(axes, lambda a: a.error, "double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every embedding, whitened over the distinct ones."""
    session.prepare(spark)
    rows = whiten(session.table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    each = rows.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", "place").alias("explained"),
        "identity_error",
    )
