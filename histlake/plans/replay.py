"""The batch-by-batch apply, computed in one pass over all batches.

Applying batches in order, each guarded against the state the earlier ones
left, is a left fold. Because an upsert only ever keeps the strictly newest
row per key, the state before batch b is the maximum over earlier batches,
which a running window over (key, seq) gives for every batch at once. The
first batch with a conflict or a stale row stops the fold; one small
aggregate finds it and only that number reaches the driver. The valid rows,
shuffled once by key, are persisted (memory and disk, recomputable from
lineage if an executor is lost) for the query that follows, so it reads them
without another scan or shuffle. There are no per-batch jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histlake.contracts import CONTRACTS, CUSTOMERS, ENTITIES, Contract
from histlake.operators import conform as C
from histlake.operators.merge import OLDER, SAME_TIME_CHANGED, state_columns, stale_updates

BATCH_COLS = ("batch_id", "seq")


def batch_table(batches: DataFrame) -> DataFrame:
    """feed_batches with times as session-zone timestamps."""
    return batches.select(
        "batch_id",
        F.col("seq").cast("int").alias("seq"),
        F.col("window_start").cast("timestamp").alias("window_start"),
        F.col("window_end").cast("timestamp").alias("window_end"),
    )


def with_seq(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Feed rows with their batch's processing order.

    feed_batches has one row per batch, so it is broadcast; feed rows of a
    batch it does not list cannot be ordered and take no part.
    """
    return feed.join(F.broadcast(batches.select("batch_id", "seq")), "batch_id")


@dataclass
class EntityReplay:
    contract: Contract
    flagged: DataFrame
    valid: DataFrame
    conflicts: DataFrame
    newest: DataFrame


NO_STOP = 1 << 30


@dataclass
class Replay:
    spark: SparkSession
    batches: DataFrame
    entities: dict[str, EntityReplay]
    stop: Column = None

    def seq_of(self, batch_id: str) -> Column:
        """Seq of a batch, as a scalar subquery over feed_batches."""
        return self.batches.filter(F.col("batch_id") == batch_id).agg(F.max("seq")).scalar()

    def last_batch(self) -> tuple[Column, Column]:
        """(batch_id, seq) of the last batch, as scalar subqueries."""
        last = self.batches.agg(F.max_by("batch_id", "seq").alias("b"), F.max("seq").alias("s"))
        return last.select("b").scalar(), last.select("s").scalar()

    def limit(self, upto_seq: Column | int | None = None) -> Column:
        """Exclusive seq bound of the applied prefix, optionally cut after `upto_seq`."""
        if upto_seq is None:
            return self.stop
        return F.least(self.stop, F.lit(upto_seq) + 1 if isinstance(upto_seq, int) else upto_seq + 1)

    def applied(self) -> DataFrame:
        """batch_id, seq of the batches that apply."""
        return self.batches.filter(F.col("seq") < self.stop).select("batch_id", "seq")

    def state(self, entity: str, upto_seq: Column | int | None = None) -> DataFrame:
        """Current state after the applied batches (and at most `upto_seq`).

        Per key, the newest row; among equal times the earliest batch, since a
        same-time resend changes neither the row nor its batch_id.
        """
        er = self.entities[entity]
        c = er.contract
        rows = er.newest.filter(F.col("seq") < self.limit(upto_seq))
        w = Window.partitionBy(c.key).orderBy(F.col(c.version).desc(), F.col("seq").asc())
        return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*state_columns(c))

    def incoming(self, entity: str, batch_id: Column | str) -> DataFrame:
        """A batch's newest valid row per key, leaving out keys whose newest time is ambiguous."""
        er = self.entities[entity]
        c = er.contract
        rows = er.newest.filter(F.col("batch_id") == batch_id)
        return rows.join(er.conflicts.select(*BATCH_COLS, c.key, c.version), [*BATCH_COLS, c.key, c.version], "left_anti")

    def versions(self) -> DataFrame:
        """Customer versions the per-batch snapshots open, with the opening batch.

        A batch's newest row opens a version when it is strictly newer than
        every earlier applied batch's; superseded rows inside a batch never
        enter. Output: customer fields, valid_from, batch_id, seq.
        """
        er = self.entities["customers"]
        rows = er.newest.filter(F.col("seq") < self.stop)
        kept = rows.filter(F.col("_prev").isNull() | (F.col("updated_at") > F.col("_prev.ts")))
        return kept.select(*CUSTOMERS.fields, F.col("updated_at").alias("valid_from"), "batch_id", "seq")

    def history(self) -> DataFrame:
        """Type-2 history: the customer fields, valid_from, valid_to."""
        w = Window.partitionBy("customer_id").orderBy("valid_from")
        return self.versions().select(
            *CUSTOMERS.fields, "valid_from", F.lead("valid_from").over(w).alias("valid_to")
        )

    def guard_violations(self, entity: str) -> DataFrame:
        """Stale or same-time-changed incoming rows of every batch.

        Up to the first failing batch the running window already holds the
        state each batch met; a later batch meets the state the applied
        prefix left.
        """
        er = self.entities[entity]
        c = er.contract
        clean = er.newest.join(
            er.conflicts.select(*BATCH_COLS, c.key, c.version), [*BATCH_COLS, c.key, c.version], "left_anti"
        )
        kind = F.when(F.col(c.version) < F.col("_prev.ts"), F.lit(OLDER)).when(
            (F.col(c.version) == F.col("_prev.ts")) & (F.col("_hash") != F.col("_prev.hash")), F.lit(SAME_TIME_CHANGED)
        )
        early = clean.filter(F.col("seq") <= self.stop).select(
            F.lit(entity).alias("entity"),
            "batch_id",
            F.col(c.key).alias("key"),
            F.col(c.version).alias("incoming_updated_at"),
            F.col("_prev.ts").alias("current_updated_at"),
            kind.alias("kind"),
        ).filter(F.col("kind").isNotNull())
        incoming = clean.filter(F.col("seq") > self.stop).select("batch_id", c.key, c.version, "_hash")
        late = stale_updates(incoming, self.state(entity), c, carry=("batch_id",)).select(
            F.lit(entity).alias("entity"),
            "batch_id",
            F.col(c.key).alias("key"),
            "incoming_updated_at",
            "current_updated_at",
            "kind",
        )
        return early.unionByName(late)


_PERSISTED: list[DataFrame] = []


def keep(df: DataFrame) -> DataFrame:
    """Persist a table derived from the current replay; released with the replay's rows."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED.append(df)
    return df


def build(spark: SparkSession, feeds: dict[str, DataFrame], batches: DataFrame) -> Replay:
    """Conform every batch of every entity and find where the fold stops.

    Valid rows are shuffled once by key; the conflict aggregate, the
    newest-per-batch window and the running-state window reuse that
    partitioning. Only the latest replay's rows stay persisted; building a
    new one releases the previous (its DataFrames stay valid and recompute).
    """
    while _PERSISTED:
        _PERSISTED.pop().unpersist()
    bt = batch_table(batches)
    entities: dict[str, EntityReplay] = {}
    for name in ENTITIES:
        c = CONTRACTS[name]
        flagged = C.flag_rows(with_seq(feeds[name], bt), c, carry=BATCH_COLS)
        valid = C.valid_rows(flagged, c).persist(StorageLevel.MEMORY_AND_DISK)
        _PERSISTED.append(valid)
        conflicts = C.version_conflicts(valid, c, BATCH_COLS)
        newest = C.newest_per_key(valid, c, BATCH_COLS)
        prior = Window.partitionBy(c.key).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        newest = newest.withColumn(
            "_prev",
            F.max(
                F.struct(
                    F.col(c.version).alias("ts"),
                    (-F.col("seq")).alias("neg_seq"),
                    F.col("_hash").alias("hash"),
                    F.col("batch_id").alias("batch"),
                )
            ).over(prior),
        )
        entities[name] = EntityReplay(c, flagged, valid, conflicts, newest)
    stop = spark.range(1).select(_stop_seq(entities).alias("stop")).first().stop
    return Replay(spark, bt, entities, stop=F.lit(stop))


def _stop_seq(entities: dict[str, EntityReplay]) -> Column:
    """Seq of the first batch with a conflict or a stale row in any entity (a scalar).

    Each batch is judged against the state of all earlier batches, which is
    right up to the first failing one: all the fold needs.
    """
    failing = None
    for er in entities.values():
        c = er.contract
        stale = er.newest.filter(
            (F.col(c.version) < F.col("_prev.ts"))
            | ((F.col(c.version) == F.col("_prev.ts")) & (F.col("_hash") != F.col("_prev.hash")))
        ).select("seq")
        part = er.conflicts.select("seq").unionByName(stale)
        failing = part if failing is None else failing.unionByName(part)
    return failing.agg(F.coalesce(F.min("seq"), F.lit(NO_STOP)).alias("stop")).scalar()
