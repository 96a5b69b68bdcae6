"""Type-2 history: snapshots, validity bounds, the dimension and as-of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histlake.contracts import CUSTOMERS, Contract
from histlake.operators.joins import keyed_join

VERSION_FIELDS = CUSTOMERS.fields


def open_versions(versions: DataFrame, key: str = "customer_id") -> DataFrame:
    """The latest version start of each key (the open version)."""
    return versions.groupBy(key).agg(F.max("valid_from").alias("_open_from"))


def snapshot(versions: DataFrame, state: DataFrame, contract: Contract = CUSTOMERS) -> DataFrame:
    """Versions a timestamp-strategy snapshot opens for `state`.

    A key without a version opens one at its updated_at; a key whose state is
    strictly newer than its open version opens another (which closes the old
    one, even when attributes are equal); everything else opens nothing, so a
    repeated snapshot adds no rows. Output: the contract fields, valid_from.
    Open versions are as many as keys and so are merged, never broadcast.
    """
    key, ts = contract.key, contract.version
    current = open_versions(versions, key).hint("merge")
    return (
        state.join(current, key, "left")
        .filter(F.col("_open_from").isNull() | (F.col(ts) > F.col("_open_from")))
        .select(*contract.fields, F.col(ts).alias("valid_from"))
    )


def with_bounds(versions: DataFrame, key: str = "customer_id") -> DataFrame:
    """Adds valid_to: the start of the key's next version, null while open.

    History is stored append-only (one row per opened version); closing a
    version never rewrites it, its end is derived here.
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w))


def version_key(key: str = "customer_id") -> F.Column:
    """Stable version id: SHA-256 of the key and the start in microseconds."""
    return F.sha2(F.concat_ws("|", F.col(key), F.unix_micros(F.col("valid_from")).cast("string")), 256)


def dimension(history: DataFrame) -> DataFrame:
    """Business view of customer history: version key, bounds, current flag."""
    return history.select(
        version_key().alias("customer_version_key"),
        "customer_id",
        "name",
        "email",
        "city",
        "tier",
        "is_deleted",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def next_version_start(dim: DataFrame) -> DataFrame:
    """Each version with the start of its successor (null for the last)."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    return dim.select("customer_id", "valid_from", "valid_to", F.lead("valid_from").over(w).alias("next_from"))


def point_in_time_join(facts: DataFrame, dim: DataFrame, at: str = "ordered_at", live_only: bool = True) -> DataFrame:
    """Left join of facts to the customer version valid at `at`.

    The whole condition sits in the join's ON clause, so a fact with no
    matching version keeps its row with null version columns. Half-open
    bounds: a fact exactly at a version start takes that version. With
    `live_only`, tombstone versions never match.
    Adds customer_version_key, customer_city_at_order, customer_tier_at_order.
    """
    versions = dim.select(
        "customer_id",
        F.col("valid_from").alias("_vf"),
        F.col("valid_to").alias("_vt"),
        F.col("is_deleted").alias("_del"),
        "customer_version_key",
        F.col("city").alias("customer_city_at_order"),
        F.col("tier").alias("customer_tier_at_order"),
    )
    if live_only:
        versions = versions.filter(~F.col("_del"))
    cond = (F.col(at) >= F.col("_vf")) & (F.col("_vt").isNull() | (F.col(at) < F.col("_vt")))
    joined = keyed_join(facts, versions, "customer_id", "left", cond)
    return joined.drop("_vf", "_vt", "_del")


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, at: str, start: str, columns: list[str], bucket: str = "day") -> DataFrame:
    """`facts` with `columns` of the key's latest version that starts at or before `at`, else nulls.

    Facts and versions are put in one order by time and the latest version is carried
    forward, so the work grows with the rows of both, however many versions a key has.
    A key's facts are dealt by `bucket` of time: first the version in force at the start
    of each bucket with facts is found, then the facts of each bucket get theirs, so a key
    with very many facts is spread over tasks. Facts with a null key or time get nulls.
    """
    when = lambda c: F.date_trunc(bucket, F.col(c))
    version = F.struct(*columns).alias("_version")
    # The order at one instant: what is carried into a bucket, a version that starts, a fact.
    starts = versions.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(start).alias("_at"), F.lit(1).alias("_order"), version)
    asked = facts.select(F.col(key).alias("_key"), when(at).alias("_at")).distinct().withColumn("_order", F.lit(2))
    latest = F.last("_version", ignorenulls=True)
    by_key = Window.partitionBy("_key").orderBy("_at", "_order")
    carried = starts.unionByName(asked, allowMissingColumns=True).withColumn("_version", latest.over(by_key)).filter("_order = 2")
    carried = carried.filter("_version IS NOT NULL").withColumn("_order", F.lit(0))
    rows = facts.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(2).alias("_order"), F.struct("*").alias("_fact"))
    all_rows = rows.unionByName(starts.unionByName(carried), allowMissingColumns=True).withColumn("_bucket", when("_at"))
    in_bucket = Window.partitionBy("_key", "_bucket").orderBy("_at", "_order")
    found = all_rows.withColumn("_version", latest.over(in_bucket)).filter("_order = 2")
    return found.select("_fact.*", *[F.col(f"_version.{c}").alias(c) for c in columns])


def point_in_time_by_order(facts: DataFrame, dim: DataFrame, at: str = "ordered_at") -> DataFrame:
    """The same rows as `point_in_time_join`, for keys with very long histories."""
    versions = dim.select("customer_id", "customer_version_key", "city", "tier", "is_deleted", "valid_from")
    found = as_of_join(facts, versions, "customer_id", at, "valid_from", ["customer_version_key", "city", "tier", "is_deleted"])
    live = lambda c, name: F.when(~F.col("is_deleted"), F.col(c)).alias(name)
    return found.select(
        *facts.columns,
        live("customer_version_key", "customer_version_key"),
        live("city", "customer_city_at_order"),
        live("tier", "customer_tier_at_order"),
    )


def totals_before(points: DataFrame, facts: DataFrame, key: str, at: str, amount: str, bucket: str = "day") -> DataFrame:
    """`points` (with columns `key` and `point`) with `n` and `total`: the key's facts before that point and their amounts.

    Totals of whole buckets of time are added up first, then the facts of the buckets that
    hold a point; no fact is paired with a point, and no task gets all facts of a key.
    """
    when = lambda c: F.date_trunc(bucket, F.col(c)).alias("_bucket")
    own = facts.select(F.col(key).alias("_key"), F.col(at).alias("_at"), when(at), F.lit(1).cast("long").alias("_n"), F.col(amount).cast("decimal(30,2)").alias("_sum"))
    asked = points.select(F.col(key).alias("_key"), when("point")).distinct()
    nothing = asked.withColumns({"_n": F.lit(0).cast("long"), "_sum": F.lit(0).cast("decimal(30,2)")})
    buckets = own.select("_key", "_bucket", "_n", "_sum").unionByName(nothing).groupBy("_key", "_bucket").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("_key", "_bucket", F.sum("_n").over(earlier).alias("_n"), F.sum("_sum").over(earlier).alias("_sum"))
    carried = carried.join(asked, ["_key", "_bucket"], "left_semi").select("*", F.lit(0).alias("_order"))
    rows = points.select(F.col(key).alias("_key"), F.col("point").alias("_at"), when("point"), F.lit(1).alias("_order"), F.struct("*").alias("_point"))
    within = own.join(asked, ["_key", "_bucket"], "left_semi").withColumn("_order", F.lit(2))
    all_rows = carried.unionByName(within, allowMissingColumns=True).unionByName(rows, allowMissingColumns=True)
    # What is carried in has no time and so comes first; at one instant a point precedes the facts.
    running = Window.partitionBy("_key", "_bucket").orderBy(F.col("_at").asc_nulls_first(), "_order").rowsBetween(Window.unboundedPreceding, 0)
    summed = lambda c: F.coalesce(F.sum(c).over(running), F.lit(0))
    found = all_rows.select("_point", summed("_n").alias("n"), summed("_sum").cast("decimal(30,2)").alias("total")).filter("_point IS NOT NULL")
    return found.select("_point.*", "n", "total")


def corrected_versions(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """A version for every time at which any batch changed a key, late ones in their true place.

    `rows` has at most one row for each batch and key, with updated_at and the batch's seq.
    Of rows with one time the one of the earliest batch stands. `late` marks a version
    whose batch came after one that had already sent a later change.
    """
    before = Window.partitionBy(key).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    same_time = Window.partitionBy(key, "updated_at").orderBy("seq")
    flagged = rows.withColumn("late", F.coalesce(F.max("updated_at").over(before) > F.col("updated_at"), F.lit(False)))
    standing = flagged.withColumn("_place", F.row_number().over(same_time)).filter("_place = 1").drop("_place")
    return with_bounds(standing.withColumn("valid_from", F.col("updated_at")), key)


def as_of(dim: DataFrame, instant) -> DataFrame:
    """Versions valid at `instant`: valid_from <= t < valid_to (open end allowed)."""
    # As text, the instant is read in the session's zone, UTC, wherever the driver runs.
    t = F.lit(str(instant)).cast("timestamp")
    return dim.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
