"""Jobs over type-2 customer history and its business view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histlake import session
from histlake.contracts import CUSTOMERS, TIERS
from histlake.operators import conform as C
from histlake.operators import quality as Q
from histlake.operators import temporal as T
from histlake.operators.gold import month_of
from histlake.operators.ordering import ordered_row_numbers
from histlake.plans import common
from histlake.plans import replay as R

HISTORY_COLUMNS = (*CUSTOMERS.fields, "valid_from", "valid_to")


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history rebuilt from all landed batches in one pass.

    Per customer, each applied batch's newest row that is newer than every
    earlier applied batch's opens a version lasting until the next one.
    """
    return common.replay(spark, tables_dir).history().select(*HISTORY_COLUMNS)


def dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.dimension(common.replay(spark, tables_dir).history())


def dim_customer_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history with version key, half-open bounds and current flag."""
    return dim(spark, tables_dir)


def next_version_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version with the start of its successor."""
    return T.next_version_start(dim(spark, tables_dir))


def check_one_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with no current version or more than one."""
    return Q.one_current(dim(spark, tables_dir))


def check_no_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions with an empty or inverted range, or overlapping their successor."""
    return Q.no_overlap(dim(spark, tables_dir)).select("customer_id", "valid_from", "valid_to", "next_from", "problem")


def history_changes_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions opened and closed, new customers, tombstones and reactivations per applied batch."""
    r = common.replay(spark, tables_dir)
    versions = r.versions()
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    flagged = versions.select(
        "batch_id",
        "is_deleted",
        F.lag("is_deleted").over(w).alias("_prev_deleted"),
        F.lag("valid_from").over(w).isNull().alias("_first"),
    )
    counts = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if("_first").alias("new_customers"),
        F.count_if(~F.col("_first")).alias("closed"),
        F.count_if("is_deleted").alias("tombstones"),
        F.count_if(~F.col("is_deleted") & F.coalesce(F.col("_prev_deleted"), F.lit(False))).alias("reactivated"),
    )
    applied = r.batches.filter(F.col("seq") < r.limit()).select("batch_id")
    metrics = ("opened", "new_customers", "closed", "tombstones", "reactivated")
    return applied.join(counts, "batch_id", "left").select(
        "batch_id", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


def write_corrected(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Writes the corrected history to `folder`/versions, and the ambiguous rows left out of it to `folder`/ambiguous.

    Every batch counts, also those an apply refuses. A customer whose newest time in a
    batch holds two sets of attributes gives no version there; these rows are for review.
    """
    feed = R.with_seq(common.feeds(spark, tables_dir)["customers"], common.batches(spark, tables_dir))
    valid = C.valid_rows(C.flag_rows(feed, CUSTOMERS, carry=R.BATCH_COLS), CUSTOMERS).persist()
    at = [*R.BATCH_COLS, CUSTOMERS.key, CUSTOMERS.version]
    newest = C.newest_per_key(valid, CUSTOMERS, R.BATCH_COLS)
    ambiguous = C.version_conflicts(valid, CUSTOMERS, R.BATCH_COLS).select(*at).join(newest.select(*at), at, "left_semi")
    T.corrected_versions(newest.join(ambiguous, at, "left_anti")).select(*HISTORY_COLUMNS, "batch_id", "late").write.parquet(f"{folder}/versions")
    valid.join(ambiguous, at, "left_semi").select("batch_id", *CUSTOMERS.fields).write.parquet(f"{folder}/ambiguous")
    valid.unpersist()


def correct_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history with late changes in their true place, written beside the preserved one."""
    folder = session.work_dir(spark, "corrected-history")
    write_corrected(spark, tables_dir, folder)
    return spark.read.parquet(f"{folder}/versions")


# The instant customer_as_of reports.
AS_OF_INSTANT = dt.datetime(2025, 7, 1)


def customer_as_of(spark: SparkSession, tables_dir: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """Customer attributes as they stood at `instant` (UTC), tombstones included."""
    return T.as_of(dim(spark, tables_dir), instant).select(
        "customer_id", "name", "email", "city", "tier", "is_deleted", "valid_from"
    )


def _transitions(d: DataFrame, column: str) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    return d.select(
        F.col(column).alias("_from"),
        F.lead(column).over(w).alias("_to"),
        F.lead("valid_from").over(w).alias("_next_from"),
    ).filter(F.col("_next_from").isNotNull())


def city_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between cities from each version to its successor, by month of the move."""
    moves = _transitions(dim(spark, tables_dir), "city").filter(~F.col("_from").eqNullSafe(F.col("_to")))
    return moves.groupBy(
        month_of("_next_from").alias("month"), F.col("_from").alias("from_city"), F.col("_to").alias("to_city")
    ).agg(F.count(F.lit(1)).alias("moves"))


def _tier_rank(column: str) -> F.Column:
    """Position of a tier in TIERS (BASIC < GOLD < PLATINUM)."""
    pairs = [x for i, t in enumerate(TIERS) for x in (F.lit(t), F.lit(i))]
    return F.create_map(*pairs)[F.col(column)]


def tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier upgrades and downgrades between consecutive versions, by month."""
    changes = _transitions(dim(spark, tables_dir), "tier").filter(~F.col("_from").eqNullSafe(F.col("_to")))
    return (
        changes.withColumn("direction", F.when(_tier_rank("_to") > _tier_rank("_from"), F.lit("up")).otherwise(F.lit("down")))
        .groupBy(
            month_of("_next_from").alias("month"),
            F.col("_from").alias("from_tier"),
            F.col("_to").alias("to_tier"),
            "direction",
        )
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version, numbered in order of customer_id then valid_from."""
    d = dim(spark, tables_dir).select(
        "customer_id", "valid_from", "valid_to", "city", "tier", "is_deleted", "is_current"
    )
    numbered = ordered_row_numbers(d, [F.col("customer_id").asc(), F.col("valid_from").asc()])
    return numbered.select(
        "row_no", "customer_id", "valid_from", "valid_to", "city", "tier", "is_deleted", "is_current"
    )
