"""Conforming raw feed rows: trim, type, validate, quarantine, dedupe.

The order of steps is normalize, validate, detect conflicts, keep the newest:
an invalid newest row lets an older valid row win, rows equal after
normalization are one version, and a conflict at a superseded time still
fails its batch.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histlake.contracts import Contract
from histlake.functions.encoding import canonical_line
from histlake.functions.parsing import trim_spaces

REJECT_REASON = "contract_validation_failed"


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 (32 bytes) of the typed attribute values, nulls and microseconds included.

    Each value is written as its length, a colon and its text (a dash for
    null), so distinct value lists never give the same input.
    """
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat_ws(",", *parts), 256))


def flag_rows(feed: DataFrame, contract: Contract, carry: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Type and validate every feed row, keeping each one.

    Output: `carry` columns, raw (the canonical line of the untouched input), the typed
    contract columns, derived columns, failed_rules (ascending), _hash (of the
    attributes) and _valid. No shuffle.
    """
    typed = contract.typed(lambda f: trim_spaces(F.col(f)))
    projected = feed.select(
        *carry,
        *[typed[f].alias(f) for f in contract.fields],
        F.struct(*[F.col(f).cast("string").alias(f) for f in contract.fields]).alias("_record"),
    )
    derived = contract.derived()
    if derived:
        projected = projected.select("*", *[e.alias(n) for n, e in derived.items()])
    rules = contract.rules()
    names = F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in contract.rule_names]))
    # Most rows break no rule, so the names are only put together where one is broken.
    failed = F.when(functools.reduce(Column.__or__, rules.values()), names).otherwise(F.array().cast("array<string>"))
    checked = projected.select("*", failed.alias("failed_rules"))
    # The checked row leaves through a generator, a boundary filters on its
    # columns cannot cross: pushed below it, a filter on _valid would be
    # rewritten in terms of the raw fields and re-run every typing and rule
    # expression. Batch columns stay outside, so batch filters still reach the
    # scan. The raw line and the hash are made above it, from the rows that are
    # left, and not at all where they are not used.
    outside = [*carry, "_record"]
    inner = [c for c in checked.columns if c not in outside]
    return checked.select(*outside, F.inline(F.array(F.struct(*inner)))).select(
        *carry,
        canonical_line(contract.fields, "_record").alias("raw"),
        *inner,
        row_hash(contract.attributes).alias("_hash"),
        (F.size("failed_rules") == 0).alias("_valid"),
    )


def quarantine(flagged: DataFrame, contract: Contract, carry: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Every invalid row, repeats kept, with its values, raw record and broken rules."""
    return flagged.filter(~F.col("_valid")).select(
        *carry,
        *contract.columns,
        "raw",
        F.lit(REJECT_REASON).alias("reject_reason"),
        "failed_rules",
    )


def valid_rows(flagged: DataFrame, contract: Contract) -> DataFrame:
    """Valid rows hash-partitioned by key.

    The conflict aggregate, the newest-per-batch window and the cross-batch
    windows all cluster on the key, so one shuffle here serves all of them;
    without it each would plan its own exchange on a different column set.
    """
    return flagged.filter(F.col("_valid")).repartition(contract.key)


def version_conflicts(valid: DataFrame, contract: Contract, batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Key and time pairs within a batch holding more than one attribute set.

    Output: batch columns, key, updated_at, versions, rows.
    """
    key, ts = contract.key, contract.version
    per_version = valid.groupBy(*batch_cols, key, ts, "_hash").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*batch_cols, key, ts)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
        .filter(F.col("versions") > 1)
    )


def newest_per_key(valid: DataFrame, contract: Contract, batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """The newest valid row of each key within each batch (a top-1 window)."""
    w = Window.partitionBy(*batch_cols, contract.key).orderBy(F.col(contract.version).desc())
    return valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def newest_and_conflicts(valid: DataFrame, contract: Contract, batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """As `newest_per_key`, with `conflict`: whether the key holds two attribute sets at one time in the batch."""
    batch = Window.partitionBy(contract.key, *batch_cols)
    by_time = batch.orderBy(F.col(contract.version).desc())
    version = F.struct(*contract.attributes)
    neighbour = F.lag(F.struct(F.col(contract.version).alias("at"), version.alias("version"))).over(by_time)
    differs = (F.col("_next.at") == F.col(contract.version)) & ~F.col("_next.version").eqNullSafe(version)
    return (
        valid.withColumns({"_next": neighbour, "_rn": F.row_number().over(by_time)})
        .withColumn("_differs", F.coalesce(differs, F.lit(False)))
        .withColumn("conflict", F.max("_differs").over(batch))
        .filter("_rn = 1")
        .drop("_next", "_rn", "_differs")
    )


def conflicting_batches(flagged: DataFrame, contract: Contract, batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Batches where some key and time hold two attribute sets among valid rows.

    Two versions show as different smallest and largest hashes, so this is a
    single aggregation that combines map-side; its result has at most one
    row per batch.
    """
    valid = flagged.filter(F.col("_valid"))
    per_time = valid.groupBy(*batch_cols, contract.key, contract.version).agg(
        F.min("_hash").alias("_lo"), F.max("_hash").alias("_hi")
    )
    return per_time.filter(F.col("_lo") != F.col("_hi")).select(*batch_cols).distinct()


def conform(flagged: DataFrame, contract: Contract, batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per batch and key: its newest valid row; nothing for a conflicting batch.

    The set of conflicting batches is bounded by the number of batches, so it
    is broadcast to the anti join.
    """
    bad = conflicting_batches(flagged, contract, batch_cols)
    newest = newest_per_key(valid_rows(flagged, contract), contract, batch_cols)
    return newest.join(F.broadcast(bad), list(batch_cols), "left_anti")


def clean_columns(contract: Contract, carry: Sequence[str] = ("batch_id",)) -> list[str]:
    return [*carry, *contract.columns]


def batch_metrics(flagged: DataFrame, contract: Contract, batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """input, accepted_unique, rejected and conflicts per batch, from one scan.

    Three stacked aggregations, each over the previous one's groups: per
    batch, key and time (row counts and the smallest and largest attribute
    hash among valid rows, so two versions show as min != max), then per
    batch and key, then per batch. The first combines map-side, so the
    shuffles carry one row per group, never the feed's rows.
    accepted_unique counts distinct keys among valid rows even when the batch
    fails on a conflict; superseded and repeated valid rows count in neither
    accepted_unique nor rejected.
    """
    key, ts = contract.key, contract.version
    valid = F.col("_valid")
    per_time = flagged.groupBy(*batch_cols, key, ts).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~valid).alias("_rejected"),
        F.count_if(valid).alias("_valid_rows"),
        F.min(F.when(valid, F.col("_hash"))).alias("_lo"),
        F.max(F.when(valid, F.col("_hash"))).alias("_hi"),
    )
    per_key = per_time.groupBy(*batch_cols, key).agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_rejected").alias("_rejected"),
        F.max((F.col("_valid_rows") > 0).cast("int")).alias("_accepted"),
        F.count_if(F.col("_lo") != F.col("_hi")).alias("_conflicts"),
    )
    # Rows with a null or empty key are never valid, so they add to input and rejected only.
    accepted = F.col("_accepted") * (F.col(key).isNotNull() & (F.col(key) != "")).cast("int")
    return per_key.groupBy(*batch_cols).agg(
        F.sum("_rows").cast("bigint").alias("input"),
        F.sum(accepted).cast("bigint").alias("accepted_unique"),
        F.sum("_rejected").cast("bigint").alias("rejected"),
        F.sum("_conflicts").cast("bigint").alias("conflicts"),
    )
