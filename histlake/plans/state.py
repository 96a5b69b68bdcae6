"""Jobs over the current state that the batches leave, applied in order.

A batch applies only when all three entities pass the conflict check and the
stale-update guard; the first that does not stops the run. The fold is
computed in one pass (see `histlake.plans.replay`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histlake.contracts import CONTRACTS, CUSTOMERS, ENTITIES
from histlake.operators import merge as M
from histlake.operators import temporal as T
from histlake.plans import common
from histlake.plans.replay import Replay


def state_output(df: DataFrame, entity: str) -> DataFrame:
    """State rows as published: the typed columns and batch_id, no hash."""
    return df.select(*CONTRACTS[entity].columns, "batch_id")


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers: per key the row last inserted or replaced, with its batch."""
    return state_output(common.replay(spark, tables_dir).state("customers"), "customers")


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders: per key the row last inserted or replaced, with its batch."""
    return state_output(common.replay(spark, tables_dir).state("orders"), "orders")


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products: per key the row last inserted or replaced, with its batch."""
    return state_output(common.replay(spark, tables_dir).state("products"), "products")


# The audit point of silver_as_of_batch.
AS_OF_BATCH = "batch_006"


def silver_as_of_batch(spark: SparkSession, tables_dir: str, batch_id: str = AS_OF_BATCH) -> DataFrame:
    """Customer state as it stood right after `batch_id`."""
    r = common.replay(spark, tables_dir)
    return state_output(r.state("customers", upto_seq=r.seq_of(batch_id)), "customers")


def stale_update_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rows older than the state, or equally old with other attributes."""
    r = common.replay(spark, tables_dir)
    out = None
    for entity in ENTITIES:
        part = r.guard_violations(entity)
        out = part if out is None else out.unionByName(part)
    return out


def _last_batch_merge(spark: SparkSession, tables_dir: str) -> tuple[Replay, DataFrame, DataFrame]:
    """State before the last batch, and that batch's clean customers."""
    r = common.replay(spark, tables_dir)
    last_id, last_seq = r.last_batch()
    current = r.state("customers", upto_seq=last_seq - 1)
    incoming = r.incoming("customers", last_id).select(*M.state_columns(CUSTOMERS))
    return r, current, incoming


def upsert_newer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last batch's customers merged into the earlier state, strictly newer rows only."""
    _, current, incoming = _last_batch_merge(spark, tables_dir)
    return state_output(M.upsert_newer(current, incoming, CUSTOMERS), "customers")


def replace_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last batch's customers replace the earlier state's rows of the same key."""
    _, current, incoming = _last_batch_merge(spark, tables_dir)
    return state_output(M.replace_by_key(current, incoming, CUSTOMERS), "customers")


def delete_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier state without the keys the last batch brings."""
    _, current, incoming = _last_batch_merge(spark, tables_dir)
    return state_output(M.delete_by_key(current, incoming, CUSTOMERS), "customers")


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many batches after the month they were placed orders first arrived.

    Arrival is the lowest applied batch with a valid row of the order; home
    is the batch whose window holds its current ordered_at, looked up by day.
    """
    r = common.replay(spark, tables_dir)
    er = r.entities["orders"]
    arrival = (
        er.valid.filter(F.col("seq") < r.limit()).groupBy("order_id").agg(F.min("seq").alias("arrival_seq"))
    )
    state = r.state("orders").select("order_id", "ordered_at", "order_amount")
    days = F.explode(F.sequence(F.to_date("window_start"), F.to_date("window_end"))).alias("day")
    windows = r.batches.select(F.col("seq").alias("home_seq"), "window_start", "window_end", days)
    homed = state.join(
        windows,
        (F.to_date("ordered_at") == F.col("day")) & (F.col("ordered_at") >= F.col("window_start")) & (F.col("ordered_at") < F.col("window_end")),
        "left",
    )
    return (
        homed.join(arrival, "order_id")
        .select((F.col("arrival_seq") - F.col("home_seq")).cast("int").alias("lag"), "order_amount")
        .groupBy("lag")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_amount").cast("decimal(30,2)").alias("revenue"))
    )


def order_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders accepted in two or more versions, with first and last amounts."""
    r = common.replay(spark, tables_dir)
    rows = r.entities["orders"].newest.filter(F.col("seq") < r.limit())
    return (
        rows.groupBy("order_id")
        .agg(
            F.count_distinct("updated_at").alias("versions"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
            F.min_by("order_amount", "updated_at").alias("first_amount"),
            F.max_by("order_amount", "updated_at").alias("last_amount"),
        )
        .filter(F.col("versions") >= 2)
    )


def product_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose product was named differently when ordered than now.

    The name at order time is that of the latest accepted version until then,
    carried forward in time order.
    """
    r = common.replay(spark, tables_dir)
    versions = r.entities["products"].newest.filter(F.col("seq") < r.limit()).select(
        "product_id", "updated_at", F.col("product_name").alias("name_at_order")
    )
    orders = r.state("orders").select("order_id", "product_id", "ordered_at")
    current = r.state("products").select("product_id", F.col("product_name").alias("current_name"))
    at_order = T.as_of_join(orders, versions, "product_id", "ordered_at", "updated_at", ["name_at_order"])
    return (
        at_order.join(current, "product_id")
        .filter(F.col("name_at_order").isNotNull() & F.col("current_name").isNotNull())
        .filter(F.col("name_at_order") != F.col("current_name"))
        .select("order_id", "product_id", "ordered_at", "name_at_order", "current_name")
    )
