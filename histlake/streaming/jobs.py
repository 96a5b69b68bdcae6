"""Structured Streaming jobs over the batch feeds.

Batches arrive one at a time: each is dropped into the stream's source folder
and the query runs with an `availableNow` trigger, so every batch becomes one
micro-batch, processed in seq order. The file source and the checkpoint make
consumption exactly-once; the `foreachBatch` sinks write only folders keyed by
the batch they process, so a micro-batch replayed after a crash rewrites the
same rows instead of adding them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histlake import session
from histlake.contracts import CONTRACTS, CUSTOMERS, ENTITIES, ORDERS
from histlake.operators import conform as C
from histlake.operators import gold as G
from histlake.operators import merge as M
from histlake.plans import common
from histlake.plans.pipeline import Lake, batch_lines

BatchHandler = Callable[[DataFrame, int], None]


class BatchStream:
    """A stream over a folder that receives one landed batch at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.fmt = fmt
        self.source = f"{root}/source"
        self.checkpoint = f"{root}/checkpoint"

    def drop(self, rows: DataFrame, batch_id: str) -> None:
        """Deliver one batch into the source folder."""
        rows.drop("batch_id").write.mode("overwrite").format(self.fmt).save(f"{self.source}/batch_id={batch_id}")

    def run(self, handler: BatchHandler) -> None:
        """Process everything delivered so far; raises what the handler raised."""
        stream = self.spark.readStream.schema(self.schema).format(self.fmt).load(self.source)
        query = (
            stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """`rows` held by the executors while several results are made of them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class StreamStopped(RuntimeError):
    """A micro-batch was refused (conflict or stale update); the stream stops."""


def _feed_schema(entity: str) -> StructType:
    return StructType([*CONTRACTS[entity].raw_schema.fields, *StructType.fromDDL("batch_id string").fields])


def _deliver(stream: BatchStream, feed: DataFrame, batches: list[tuple[str, int]], handler: BatchHandler, stop_at: int | None = None) -> bool:
    """Drop and process batches in order; False when the handler stopped the stream."""
    for i, (b, _) in enumerate(batches):
        if stop_at is not None and i >= stop_at:
            return True
        stream.drop(feed.filter(F.col("batch_id") == b), b)
        try:
            stream.run(handler)
        except StreamingQueryException as e:
            if "StreamStopped" in str(e) or "refused" in str(e):
                return False
            raise
    return True


def _ordered(spark: SparkSession, tables_dir: str) -> list[tuple[str, int]]:
    return [(r.batch_id, r.seq) for r in common.batches(spark, tables_dir).orderBy("seq").collect()]


# ------------------------------------------------------------- conform


def conform_sink(root: str) -> BatchHandler:
    """foreachBatch sink: clean rows and quarantine of each batch in the micro-batch."""

    def handle(df: DataFrame, epoch: int) -> None:
        mode = {"partitionOverwriteMode": "dynamic"}
        with computed_once(C.flag_rows(df, ORDERS)) as flagged:
            C.conform(flagged, ORDERS).select(*C.clean_columns(ORDERS)).write.mode("overwrite").options(**mode).partitionBy(
                "batch_id"
            ).parquet(f"{root}/clean")
            C.quarantine(flagged, ORDERS).write.mode("overwrite").options(**mode).partitionBy("batch_id").parquet(
                f"{root}/quarantine"
            )

    return handle


def stream_conform_orders(spark: SparkSession, tables_dir: str, stop_at: int | None = None) -> DataFrame:
    """The order feed conformed as a stream, one micro-batch per batch.

    With `stop_at`, the stream stops after that many batches and restarts
    from its checkpoint, which must give the same rows.
    """
    feed = common.feeds(spark, tables_dir)["orders"]
    batches = _ordered(spark, tables_dir)
    root = session.work_dir(spark, "stream-conform")
    stream = BatchStream(spark, root, _feed_schema("orders"))
    handler = conform_sink(root)
    if stop_at is not None:
        _deliver(stream, feed, batches, handler, stop_at)
        stream = BatchStream(spark, root, _feed_schema("orders"))
        remaining = batches[stop_at:]
        _deliver(stream, feed, remaining, handler)
    else:
        _deliver(stream, feed, batches, handler)
    return _read_partitioned(spark, f"{root}/clean", C.clean_columns(ORDERS))


def _read_partitioned(spark: SparkSession, path: str, columns) -> DataFrame:
    found = session.stored(spark, path)
    return spark.createDataFrame([], _empty_schema(columns)) if found is None else found.select(*columns)


def _empty_schema(columns) -> StructType:
    return StructType.fromDDL(", ".join(f"{c} string" for c in columns))


# ------------------------------------------------------------- state


class StreamState:
    """Current state of one entity: a folder for each batch with its rows and what they do to the state.

    The state is each key's newest row among those that applied batches inserted or
    replaced, so a batch writes its own rows only.
    """

    def __init__(self, spark: SparkSession, root: str, entity: str):
        self.spark = spark
        self.root = root
        self.contract = CONTRACTS[entity]
        self.entity = entity

    def applied(self) -> list[str]:
        log = session.stored(self.spark, f"{self.root}/_applied", "json", "batch_id string, seq int")
        return [] if log is None else [r.batch_id for r in log.orderBy("seq").collect()]

    def changes(self, batches: list[str]) -> DataFrame | None:
        """The rows that `batches` inserted or replaced; None without batches."""
        folders = [f"{self.root}/{self.entity}/batch={b}" for b in batches]
        return self.spark.read.parquet(*folders).filter(F.col("operation").isin(M.INSERT, M.REPLACE)) if folders else None

    def current(self) -> DataFrame | None:
        changes = self.changes(self.applied())
        return None if changes is None else M.newest_changes(changes, self.contract)

    def apply(self, df: DataFrame, batch_id: str, seq: int) -> DataFrame:
        """Guard and merge one batch; returns the rows it inserted or replaced, raises StreamStopped when it is refused.

        The batch's rows and the stored ones of their keys meet in one shuffle.
        """
        applied = self.applied()
        if batch_id in applied:
            return self.changes([batch_id])
        c = self.contract
        columns = [*c.columns, "batch_id"]
        rows = C.flag_rows(df, c).filter("_valid").select(*columns, F.lit(1).alias("_place"))
        stored = self.changes(applied)
        if stored is not None:
            rows = rows.unionByName(stored.select(*columns, F.lit(0).alias("_place")))
        newest = C.newest_and_conflicts(rows.repartition(c.key), c, ("_place",))
        target = f"{self.root}/{self.entity}/batch={batch_id}"
        M.classified(newest, c, "_place").filter("_place = 1").drop("_place").write.mode("overwrite").parquet(target)
        stale = F.col("operation").isin(M.OLDER, M.SAME_TIME_CHANGED)
        found = self.spark.read.parquet(target).agg(F.count_if("conflict").alias("conflicts"), F.count_if(stale).alias("stale")).first()
        if found.conflicts:
            raise StreamStopped(f"refused {batch_id}: same-time conflict")
        if found.stale:
            raise StreamStopped(f"refused {batch_id}: stale update")
        self.spark.createDataFrame([(batch_id, seq)], "batch_id string, seq int").coalesce(1).write.mode("append").json(
            f"{self.root}/_applied"
        )
        return self.changes([batch_id])


def _per_batch(df: DataFrame, seqs: dict[str, int]) -> list[tuple[str, int]]:
    """The batches present in a micro-batch, in seq order (normally exactly one)."""
    ids = [r.batch_id for r in df.select("batch_id").distinct().collect()]
    return sorted(((b, seqs[b]) for b in ids if b in seqs), key=lambda x: x[1])


def stream_upsert_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order state kept current from the order stream; a refused micro-batch stops it."""
    feed = common.feeds(spark, tables_dir)["orders"]
    batches = _ordered(spark, tables_dir)
    seqs = dict(batches)
    root = session.work_dir(spark, "stream-orders")
    state = StreamState(spark, root, "orders")

    def handle(df: DataFrame, epoch: int) -> None:
        for b, seq in _per_batch(df, seqs):
            state.apply(df.filter(F.col("batch_id") == b), b, seq)

    _deliver(BatchStream(spark, f"{root}/stream", _feed_schema("orders")), feed, batches, handle)
    current = state.current()
    if current is None:
        return spark.createDataFrame([], _empty_schema([*ORDERS.columns, "batch_id"]))
    return current.select(*ORDERS.columns, "batch_id")


def stream_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 customer history maintained from the customer stream."""
    from histlake.operators import temporal as T

    feed = common.feeds(spark, tables_dir)["customers"]
    batches = _ordered(spark, tables_dir)
    seqs = dict(batches)
    root = session.work_dir(spark, "stream-history")
    state = StreamState(spark, root, "customers")
    history = f"{root}/history"

    def snapshotted() -> list[str]:
        log = session.stored(spark, f"{root}/_snapshots", "json", "batch_id string")
        return [] if log is None else [r.batch_id for r in log.collect()]

    def versions(exclude: str | None = None) -> DataFrame | None:
        done = [b for b in snapshotted() if b != exclude]
        if not done:
            return None
        return spark.read.parquet(history).filter(F.col("batch_id").isin(done))

    def handle(df: DataFrame, epoch: int) -> None:
        for b, seq in _per_batch(df, seqs):
            changed = state.apply(df.filter(F.col("batch_id") == b), b, seq)
            if b in snapshotted():
                continue
            # Every earlier batch has its snapshot, so only rows that this one changed open versions.
            prior = versions(exclude=b)
            if prior is None:
                opened = changed.select(*CUSTOMERS.fields, F.col("updated_at").alias("valid_from"))
            else:
                opened = T.snapshot(prior.drop("batch_id"), changed)
            opened.withColumn("batch_id", F.lit(b)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(history)
            spark.createDataFrame([(b,)], "batch_id string").coalesce(1).write.mode("append").json(f"{root}/_snapshots")

    _deliver(BatchStream(spark, f"{root}/stream", _feed_schema("customers")), feed, batches, handle)
    v = versions()
    if v is None:
        return spark.createDataFrame([], _empty_schema([*CUSTOMERS.fields, "valid_from", "valid_to"]))
    return T.with_bounds(v.drop("batch_id")).select(*CUSTOMERS.fields, "valid_from", "valid_to")


def stream_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by city at order time, kept current as landed batches stream in.

    The stream reads the landing area itself: each landed batch (all three
    entities) is one micro-batch, applied, snapshotted and followed by a full
    recompute of the result, which replaces the previous one.
    """
    feeds = common.feeds(spark, tables_dir)
    batches = _ordered(spark, tables_dir)
    seqs = dict(batches)
    lake = Lake(spark, session.work_dir(spark, "stream-revenue"))
    result = f"{lake.root}/result"
    schema = StructType.fromDDL("value string, batch_id string, entity string")

    def handle(df: DataFrame, epoch: int) -> None:
        for b, seq in _per_batch(df, seqs):
            lines = df.filter(F.col("batch_id") == b)
            frames = {}
            for e in ENTITIES:
                c = CONTRACTS[e]
                frames[e] = lines.filter(F.col("entity") == e).select(
                    "batch_id", F.from_json("value", c.raw_schema).alias("_r")
                ).select("batch_id", *[F.col(f"_r.{f}").alias(f) for f in c.fields])
            applied = lake.apply(b, seq, first_load=not lake.applied(), feeds=frames)
            if applied[0]["status"] != "applied":
                raise StreamStopped(f"refused {b}")
            lake.snapshot(b, seq)
            models = G.build_models(lake.state("orders"), lake.state("products"), lake.history())
            models.revenue_by_city.write.mode("overwrite").parquet(f"{result}/batch={b}")
            spark.createDataFrame([(b, seq)], "batch_id string, seq int").coalesce(1).write.mode("append").json(
                f"{result}/_published"
            )

    source = f"{lake.root}/bronze/data"
    for b, seq in batches:
        lake.land(b, seq, batch_lines(feeds, b))
        query = (
            spark.readStream.schema(schema).text(source)
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{lake.root}/stream-checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as e:
            if "refused" in str(e):
                break
            raise
    log = session.stored(spark, f"{result}/_published", "json", "batch_id string, seq int")
    published = None if log is None else log.orderBy(F.col("seq").desc()).first()
    if published is None:
        return spark.createDataFrame([], "customer_city_at_order string, order_count bigint, revenue decimal(30,2)")
    return spark.read.parquet(f"{result}/batch={published.batch_id}")


WATERMARK_DELAY = "7 days"


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders and revenue by event time, with a 7-day watermark.

    After each micro-batch the watermark is the latest ordered_at seen minus
    seven days; a later row whose UTC day window ends at or before it is
    dropped and counted. Each order counts once, by its latest kept row.
    """
    feed = common.feeds(spark, tables_dir)["orders"]
    batches = _ordered(spark, tables_dir)
    seqs = dict(batches)
    root = session.work_dir(spark, "stream-daily")
    kept_path, dropped_path, marks = f"{root}/kept", f"{root}/dropped", f"{root}/_watermarks"

    def watermark_before(seq: int):
        log = session.stored(spark, marks, "json", "seq int, max_event timestamp")
        return None if log is None else log.filter(F.col("seq") < seq).agg(F.max("max_event")).first()[0]

    def handle(df: DataFrame, epoch: int) -> None:
        for b, seq in _per_batch(df, seqs):
            seen = watermark_before(seq)
            mode = {"partitionOverwriteMode": "dynamic"}
            with computed_once(C.flag_rows(df.filter(F.col("batch_id") == b), ORDERS)) as flagged, computed_once(
                C.conform(flagged, ORDERS).select("order_id", "ordered_at", "order_amount", F.lit(seq).alias("seq"), F.lit(b).alias("batch_id"))
            ) as rows:
                day_end = F.window("ordered_at", "1 day").end
                late = F.lit(False) if seen is None else F.col("_day_end") <= (F.lit(seen) - F.expr(f"INTERVAL {WATERMARK_DELAY}"))
                marked = rows.withColumn("_day_end", day_end).withColumn("_late", late)
                for path, chosen in ((kept_path, ~F.col("_late")), (dropped_path, F.col("_late"))):
                    marked.filter(chosen).drop("_late", "_day_end").write.mode("overwrite").options(**mode).partitionBy("batch_id").parquet(path)
                top = rows.agg(F.max("ordered_at").alias("max_event")).first().max_event
            spark.createDataFrame([(seq, top)], "seq int, max_event timestamp").coalesce(1).write.mode("append").json(marks)

    _deliver(BatchStream(spark, f"{root}/stream", _feed_schema("orders")), feed, batches, handle)
    return _daily(spark, kept_path, dropped_path)


def _daily(spark: SparkSession, kept_path: str, dropped_path: str) -> DataFrame:
    schema = "order_id string, ordered_at timestamp, order_amount decimal(20,2), seq int, batch_id string"
    kept, dropped = [
        spark.createDataFrame([], schema) if found is None else found
        for found in (session.stored(spark, path) for path in (kept_path, dropped_path))
    ]
    w = Window.partitionBy("order_id").orderBy(F.col("seq").desc())
    latest = kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    per_day = latest.groupBy(F.to_date("ordered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").cast(G.REVENUE).alias("revenue")
    )
    drops = dropped.groupBy(F.to_date("ordered_at").alias("day")).agg(F.count(F.lit(1)).alias("dropped_rows"))
    return per_day.join(drops, "day", "full").select(
        "day",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "revenue",
        F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"),
    )
