"""Jobs over single batches: conforming, quarantine, conflicts, metrics, encoding.

Each takes a SparkSession and the folder holding the feed tables, and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histlake.contracts import CONTRACTS
from histlake.functions.encoding import canonical_line, grid_digests
from histlake.operators import conform as C
from histlake.plans import common


def _conform(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    c = CONTRACTS[entity]
    flagged = C.flag_rows(common.feeds(spark, tables_dir)[entity], c)
    return C.conform(flagged, c).select(*C.clean_columns(c))


def conform_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, normalized, valid customers: the newest row per batch and key."""
    return _conform(spark, tables_dir, "customers")


def conform_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, priced, valid orders: the newest row per batch and key."""
    return _conform(spark, tables_dir, "orders")


def conform_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid catalog rows: the newest row per batch and key."""
    return _conform(spark, tables_dir, "products")


def _quarantine(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    c = CONTRACTS[entity]
    return C.quarantine(C.flag_rows(common.feeds(spark, tables_dir)[entity], c), c)


def quarantine_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid customer rows with normalized values, raw record and broken rules."""
    return _quarantine(spark, tables_dir, "customers")


def quarantine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid order rows with typed values, raw record and broken rules."""
    return _quarantine(spark, tables_dir, "orders")


def quarantine_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid product rows with values, raw record and broken rules."""
    return _quarantine(spark, tables_dir, "products")


def version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and time pairs within a batch that carry two or more attribute sets."""
    frames = common.feeds(spark, tables_dir)

    def build(entity: str, feed: DataFrame) -> DataFrame:
        c = CONTRACTS[entity]
        valid = C.valid_rows(C.flag_rows(feed, c), c)
        return C.version_conflicts(valid, c).select(
            "batch_id", F.col(c.key).alias("key"), "updated_at", "versions", F.col("rows").cast("bigint").alias("rows")
        )

    return common.entity_rows(frames, build)


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """input, accepted_unique, rejected and conflicts per batch and entity."""
    frames = common.feeds(spark, tables_dir)
    measured = common.entity_rows(frames, lambda e, f: C.batch_metrics(C.flag_rows(f, CONTRACTS[e]), CONTRACTS[e]))
    grid = common.batch_entity_grid(common.batches(spark, tables_dir))
    return grid.join(measured, ["batch_id", "entity"], "left").select(
        "batch_id",
        "entity",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("input", "accepted_unique", "rejected", "conflicts")],
    )


def reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected share per batch, entity and broken rule."""
    frames = common.feeds(spark, tables_dir)

    def build(entity: str, feed: DataFrame) -> DataFrame:
        flagged = C.flag_rows(feed, CONTRACTS[entity])
        inputs = flagged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("input"))
        broken = (
            flagged.filter(~F.col("_valid"))
            .select("batch_id", F.explode("failed_rules").alias("rule"))
            .groupBy("batch_id", "rule")
            .agg(F.count(F.lit(1)).alias("rejected"))
        )
        return broken.join(inputs, "batch_id").select(
            "batch_id", "rule", "rejected", "input", (F.col("rejected") / F.col("input")).cast("double").alias("share")
        )

    return common.entity_rows(frames, build).select("batch_id", "entity", "rule", "rejected", "input", "share")


def canonical_lines(frames: dict[str, DataFrame]) -> DataFrame:
    """batch_id, entity, line for every feed row, repeats kept."""
    return common.entity_rows(
        frames, lambda e, f: f.select("batch_id", canonical_line(CONTRACTS[e].fields).alias("line"))
    ).select("batch_id", "entity", "line")


def canonical_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows encoded as canonical JSON lines."""
    return canonical_lines(common.feeds(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows repeated exactly within a batch, with their number of copies."""
    lines = canonical_lines(common.feeds(spark, tables_dir))
    return (
        lines.groupBy("batch_id", "entity", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def batch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and order-independent digest per batch and entity."""
    lines = canonical_lines(common.feeds(spark, tables_dir))
    return grid_digests(lines, common.batch_entity_grid(common.batches(spark, tables_dir)))


# Rows drawn per batch and entity for review, and the default seed.
SAMPLE_SIZE = 100
SAMPLE_SEED = 7


def sample_rejects(spark: SparkSession, tables_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded uniform sample of up to `size` quarantined rows per batch and entity.

    Each row gets a key from the seed and its own content and the `size` smallest keys per stratum
    are kept; the top-k is computed per partition before the shuffle, so no
    task ever holds a whole stratum.
    """
    frames = common.feeds(spark, tables_dir)
    rejects = common.entity_rows(
        frames,
        lambda e, f: C.quarantine(C.flag_rows(f, CONTRACTS[e]), CONTRACTS[e]).select("batch_id", "raw", "failed_rules"),
    )
    # Repeated rows are numbered, so that each copy gets a key of its own.
    copy = F.row_number().over(Window.partitionBy("batch_id", "entity", "raw").orderBy("raw"))
    keyed = rejects.withColumn("_copy", copy).withColumn("_r", F.xxhash64(F.lit(seed), "batch_id", "entity", "raw", "_copy"))
    w = Window.partitionBy("batch_id", "entity").orderBy("_r")
    return (
        keyed.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= size)
        .select("batch_id", "entity", "raw", "failed_rules")
    )


# Share of a batch's order rows that makes a customer hot.
HOT_SHARE = 0.01


def approx_hot_customers(spark: SparkSession, tables_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Customers sending at least `share` of a batch's order rows.

    Counting is an aggregation with map-side combining, so the hot account's
    rows collapse to one partial count per task before any shuffle; the
    counts are exact, inside the tolerance the report allows.
    """
    orders = (
        common.feeds(spark, tables_dir)["orders"]
        .select("batch_id", F.trim(F.col("customer_id")).alias("customer_id"))
        .filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    )
    # One row per batch: broadcast to the join below.
    totals = orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    per_customer = (
        orders.groupBy("batch_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("rows_approx"))
    )
    return (
        per_customer.join(F.broadcast(totals), "batch_id")
        .filter(F.col("rows_approx") >= F.col("batch_rows") * F.lit(share))
        .select("batch_id", "customer_id", "rows_approx", "batch_rows")
    )
