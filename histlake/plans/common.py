"""Loading the feed tables and building the shared replay of the batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histlake import session
from histlake.contracts import CONTRACTS, ENTITIES, FEED_TABLES
from histlake.plans import replay as R


def feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three landed feeds: batch_id plus the contract fields, all strings."""
    session.prepare(spark)
    out = {}
    for entity in ENTITIES:
        c = CONTRACTS[entity]
        out[entity] = session.table(spark, tables_dir, FEED_TABLES[entity]).select(
            "batch_id", *[F.col(f).cast("string").alias(f) for f in c.fields]
        )
    return out


def batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return R.batch_table(session.table(spark, tables_dir, "feed_batches"))


def replay(spark: SparkSession, tables_dir: str) -> R.Replay:
    """All batches conformed and folded in order; see `histlake.plans.replay`."""
    return R.build(spark, feeds(spark, tables_dir), batches(spark, tables_dir))


def entity_rows(frames: dict[str, DataFrame], build) -> DataFrame:
    """Union of `build(entity, frame)` over the entities, with an entity column."""
    out = None
    for entity in ENTITIES:
        part = build(entity, frames[entity]).select(F.lit(entity).alias("entity"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def batch_entity_grid(batch_ids: DataFrame) -> DataFrame:
    """One row per batch and entity; batches are few, so this stays small."""
    return batch_ids.select("batch_id", F.explode(F.array(*[F.lit(e) for e in ENTITIES])).alias("entity"))
