"""Shards of nearly equal size through a fixed number of virtual slots.

A record's hash decides its slot for good. A small versioned table maps slots to
shards; to rebalance, slots change their shard and the records in all others stay
where they are. Bytes are added up for each slot, so planning handles `slots` rows
whatever the number of records.

Defined cases: a null text has no bytes; a record without an id is placed by its
text alone; records repeated in every column share a slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histlake import session
from histlake.llm.rows import documents, whole_text, written

SLOTS = 4096
SHARDS = 24
RECORD_BYTES = 8


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from 0 to slots - 1."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def plan_map(loads: DataFrame, shards: int, slack: float = 0.01) -> DataFrame:
    """Maps slots to shards so that the shards' bytes come out nearly equal.

    `loads` has slot, bytes and shard (null for a slot not placed yet). Slots
    stay in their shard up to its fair share of bytes plus `slack`; those beyond
    it, and those without a shard or with one that no longer exists, are placed
    from the largest to the smallest, each into the shard with the fewest bytes.
    Returns slot, bytes, shard and moved.
    """
    total = F.sum("bytes").over(Window.partitionBy())
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
    stays = F.coalesce((F.col("shard") < shards) & (filled <= total / shards * (1 + slack)), F.lit(False))
    marked = loads.select("slot", F.col("bytes").cast("long"), F.col("shard").cast("int"), stays.alias("stays"))
    one = marked.agg(
        F.collect_list(F.struct((-F.col("bytes")).alias("less"), "slot", "shard", "stays")).alias("all")
    ).select(F.array_sort("all").alias("all"))
    start = one.selectExpr(
        "filter(all, x -> not x.stays) AS free",
        "filter(all, x -> x.stays) AS kept",
        f"transform(sequence(0, {shards - 1}), s -> aggregate(all, 0L, (a, x) -> a - if(x.stays and x.shard = s, x.less, 0L))) AS loads",
    )
    placed = start.selectExpr(
        "kept",
        """aggregate(free,
            struct(loads, cast(array() AS array<struct<slot: int, bytes: bigint, shard: int>>) AS placed),
            (a, x) -> struct(
                transform(a.loads, (b, i) -> if(i = array_position(a.loads, array_min(a.loads)) - 1, b - x.less, b)) AS loads,
                cast(concat(a.placed, array(struct(x.slot AS slot, -x.less AS bytes,
                    cast(array_position(a.loads, array_min(a.loads)) - 1 AS int) AS shard)))
                    AS array<struct<slot: int, bytes: bigint, shard: int>>) AS placed)).placed AS placed""",
    )
    moved = placed.selectExpr("inline(placed)").withColumn("moved", F.lit(True))
    return placed.selectExpr("inline(kept)").selectExpr("slot", "-less AS bytes", "shard", "false AS moved").unionByName(moved)


def save_map(plan: DataFrame, folder: str, version: int) -> None:
    """Stores a map as a new version; an existing version is never overwritten."""
    plan.select("slot", "shard").coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def rebalance(records: DataFrame, folder: str, version: int, shards: int) -> DataFrame:
    """Edits version `version` of a map for the records' present bytes and number of shards.

    `records` has slot and size. Stores the result as the next version and returns it.
    """
    old = load_map(records.sparkSession, folder, version)
    loads = records.groupBy("slot").agg(F.sum("size").alias("bytes"))
    plan = plan_map(loads.join(old, "slot", "full_outer").fillna(0, ["bytes"]), shards)
    save_map(plan, folder, version + 1)
    return load_map(records.sparkSession, folder, version + 1)


def assign(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds shard and position to records with doc_id, text_crc32 and slot.

    Positions count the records of each shard from 0 without gaps. Every slot is
    numbered by itself and starts where the shard's slots before it end, so no
    task sees a whole shard. The map has one row for each slot and is broadcast.
    """
    counts = records.groupBy("slot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "slot")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32"))
    return (
        records.withColumn("within", within)
        .join(F.broadcast(starts), "slot")
        .withColumn("position", F.col("start") + F.col("within") - 1)
        .drop("start", "within")
    )


def records_of(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and slot of every document."""
    crc = F.crc32(F.encode(whole_text(), "UTF-8"))
    sized = docs.select(
        F.col("doc_id"), (F.octet_length(whole_text()) + F.lit(RECORD_BYTES)).cast("long").alias("size"), crc.alias("text_crc32")
    )
    return sized.withColumn("slot", slot_of(F.col("doc_id"), F.col("text_crc32"), slots=slots))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and its position there, with shards of nearly equal bytes."""
    records = written(records_of(documents(spark, tables_dir)), "shard-records")
    folder = session.work_dir(spark, "slot-map")
    loads = records.groupBy("slot").agg(F.sum("size").alias("bytes")).withColumn("shard", F.lit(None).cast("int"))
    save_map(plan_map(loads, SHARDS), folder, 1)
    return assign(records, load_map(spark, folder, 1)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )
