"""Current-state maintenance: the stale-update guard and three upsert flavours.

State rows are a contract's typed columns plus _hash (of the attributes) and
batch_id (the batch that last inserted or replaced the row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histlake.contracts import Contract

OLDER = "older"
SAME_TIME_CHANGED = "same_time_changed"


def state_columns(contract: Contract) -> list[str]:
    return [*contract.columns, "_hash", "batch_id"]


def stale_updates(
    incoming: DataFrame, current: DataFrame, contract: Contract, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Incoming rows older than the current row, or equally old with other attributes.

    An inner equi-join on the key with a theta filter; a new key never
    violates and an equal-time, equal-hash resend is harmless.
    Output: `carry` columns of incoming, key, incoming_updated_at,
    current_updated_at, kind.
    """
    key, ts = contract.key, contract.version
    s = incoming.select(*carry, key, F.col(ts).alias("_s_ts"), F.col("_hash").alias("_s_hash"))
    t = current.select(key, F.col(ts).alias("_t_ts"), F.col("_hash").alias("_t_hash"))
    kind = F.when(F.col("_s_ts") < F.col("_t_ts"), F.lit(OLDER)).when(
        (F.col("_s_ts") == F.col("_t_ts")) & (F.col("_s_hash") != F.col("_t_hash")), F.lit(SAME_TIME_CHANGED)
    )
    return (
        s.join(t, key)
        .select(
            *carry,
            key,
            F.col("_s_ts").alias("incoming_updated_at"),
            F.col("_t_ts").alias("current_updated_at"),
            kind.alias("kind"),
        )
        .filter(F.col("kind").isNotNull())
    )


INSERT, REPLACE, RESEND = "insert", "replace", "resend"
CHANGE_COLUMNS = ("operation", "previous_updated_at", "changed_fields", "replaced_by")


def classified(rows: DataFrame, contract: Contract, place: str) -> DataFrame:
    """Rows with what an upsert does with them, when batches are applied in the order of `place`.

    `rows` has at most one row for each key and place. `operation` is insert, replace
    (strictly newer), resend (the current row again), or the kind of a violation as in
    `stale_updates`. A replacement carries the time of the row it replaces and the names
    of the attributes that differ. Up to the first batch with a violation, the row before
    is the current one; no later batch may be applied without asking again.
    """
    ts, attributes = contract.version, sorted(contract.attributes)
    before = F.lag(F.struct(ts, *attributes)).over(Window.partitionBy(contract.key).orderBy(place))
    differ = F.array_compact(F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"_old.{a}")), F.lit(a)) for a in attributes]))
    newer = F.col(ts) > F.col(f"_old.{ts}")
    operation = (
        F.when(F.col("_old").isNull(), INSERT)
        .when(newer, REPLACE)
        .when(F.col(ts) < F.col(f"_old.{ts}"), OLDER)
        .when(F.size(differ) > 0, SAME_TIME_CHANGED)
        .otherwise(RESEND)
    )
    facts = (operation, F.when(newer, F.col(f"_old.{ts}")), F.when(newer, differ))
    return rows.withColumn("_old", before).select(*rows.columns, *[f.alias(n) for f, n in zip(facts, CHANGE_COLUMNS)])


def with_successor(rows: DataFrame, contract: Contract, place: str) -> DataFrame:
    """Classified rows with `replaced_by`, the batch whose row next takes their place, null if none does."""
    later = Window.partitionBy(contract.key).orderBy(place).rowsBetween(1, Window.unboundedFollowing)
    return rows.withColumn("replaced_by", F.first(F.when(F.col("operation") == REPLACE, F.col("batch_id")), ignorenulls=True).over(later))


def newest_changes(changes: DataFrame, contract: Contract) -> DataFrame:
    """The state that a log of inserted and replacing rows amounts to: each key's newest row."""
    newest = Window.partitionBy(contract.key).orderBy(F.col(contract.version).desc())
    return changes.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")


def upsert_newer(current: DataFrame, incoming: DataFrame, contract: Contract) -> DataFrame:
    """Insert new keys, replace a key only with a strictly newer row, keep the rest.

    A full outer join on the key that takes each whole row from one side,
    never mixing columns of the two.
    """
    key, ts = contract.key, contract.version
    cols = state_columns(contract)
    t = current.select(F.col(key).alias("_k"), F.struct(*cols).alias("_t"))
    s = incoming.select(F.col(key).alias("_k"), F.struct(*cols).alias("_s"))
    take_incoming = F.col("_t").isNull() | (F.col("_s").isNotNull() & (F.col(f"_s.{ts}") > F.col(f"_t.{ts}")))
    return (
        t.join(s, "_k", "full")
        .select(F.when(take_incoming, F.col("_s")).otherwise(F.col("_t")).alias("_r"))
        .select("_r.*")
    )


def delete_by_key(current: DataFrame, incoming: DataFrame, contract: Contract) -> DataFrame:
    """Current rows whose key is not among the incoming keys."""
    return current.join(incoming.select(contract.key), contract.key, "left_anti")


def replace_by_key(current: DataFrame, incoming: DataFrame, contract: Contract) -> DataFrame:
    """Incoming rows replace current rows of the same key unconditionally."""
    cols = state_columns(contract)
    return delete_by_key(current, incoming, contract).select(*cols).unionByName(incoming.select(*cols))
