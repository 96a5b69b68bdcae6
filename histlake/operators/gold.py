"""Gold models: the customer dimension, the order fact and revenue aggregates."""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histlake.operators import quality as Q
from histlake.operators.joins import keyed_join
from histlake.operators.temporal import dimension, point_in_time_join

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "ordered_at",
    "quantity",
    "unit_price",
    "order_amount",
    "product_name",
    "category",
    "customer_version_key",
    "customer_city_at_order",
    "customer_tier_at_order",
)

REVENUE = "decimal(30,2)"


def fact_orders(orders: DataFrame, products: DataFrame, dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per current order with its current product and its customer version at order time.

    Both lookups are left joins, so the fact keeps exactly the state's orders.
    `carry` names extra order columns to keep after the fact's twelve.
    """
    o = orders.select("order_id", "customer_id", "product_id", "ordered_at", "quantity", "unit_price", "order_amount", *carry)
    p = products.select("product_id", "product_name", "category")
    with_product = keyed_join(o, p, "product_id", "left")
    return point_in_time_join(with_product, dim).select(*FACT_COLUMNS, *carry)


#: The place after every batch: what lasts until then has not been replaced.
ENDLESS = 2**31 - 1


def _with_gap(rows: DataFrame, key: str, start: str | None = None) -> DataFrame:
    """Rows with `until`, the place of their successor, and for every key one without values before its first row.

    With `start`, `next_start` is that of the successor.
    """
    order = Window.partitionBy(key).orderBy("since", *([start] if start else []))
    named = [F.lead(start).over(order).alias("_next_start")] if start else []
    ranked = rows.select("*", F.lead("since").over(order).alias("_next"), F.row_number().over(order).alias("_n"), *named)
    ranked = ranked.withColumn("_gap", F.explode(F.when(F.col("_n") == 1, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    own = lambda c, gap: F.when(F.col("_gap"), gap).otherwise(c)
    values = [own(F.col(c), F.lit(None)).alias(c) for c in rows.columns if c not in (key, "since")]
    ends = [own(F.col("since"), F.lit(-1)).alias("since"), own(F.coalesce("_next", F.lit(ENDLESS)), F.col("since")).alias("until")]
    if start:
        ends.append(own(F.col("_next_start"), F.col(start)).alias("next_start"))
    return ranked.select(key, *values, *ends)


def fact_log(orders: DataFrame, products: DataFrame, versions: DataFrame) -> DataFrame:
    """The rows of `fact_orders` after each of many batches, every distinct one once.

    `since` is the place of the batch that brings a row, `until` of the first for which it
    no longer holds. Orders come with both, products (a row for each change of name or
    category) and versions of the customer dimension with `since` alone. The fact after the
    batch at place p has the rows with since <= p < until, one for each order then current.
    """
    def narrowed(rows: DataFrame, others: DataFrame, key: str, end, condition=F.lit(True)) -> DataFrame:
        """`rows` cut where the row of `others` that they find gives way to another."""
        others = others.withColumnsRenamed({"since": "_since", "until": "_until"})
        meets = condition & (F.col("_since") < F.col("until")) & (F.col("since") < end)
        return keyed_join(rows, others, key, "left", meets).withColumns(
            {"since": F.greatest("since", "_since"), "until": F.least("until", F.when(F.col("_since").isNotNull(), end))}
        ).drop("_since", "_until")

    found = narrowed(orders, _with_gap(products, "product_id"), "product_id", F.col("_until"))
    live = lambda c: F.when(~F.col("is_deleted"), F.col(c))
    named = versions.select(
        "customer_id", "valid_from", "since", live("customer_version_key").alias("customer_version_key"),
        live("city").alias("customer_city_at_order"), live("tier").alias("customer_tier_at_order"),
    )
    # A version that starts later than the order never takes it over.
    end = F.when(F.col("next_start") <= F.col("ordered_at"), F.col("_until")).otherwise(F.lit(ENDLESS))
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("ordered_at"))
    found = narrowed(found, _with_gap(named, "customer_id", "valid_from"), "customer_id", end, started)
    return found.select(*FACT_COLUMNS, "since", "until")


def revenue_by(fact: DataFrame, *groups) -> DataFrame:
    """order_count and revenue per group, the null group included."""
    return fact.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").cast(REVENUE).alias("revenue")
    )


def month_of(c: str) -> F.Column:
    """'YYYY-MM' in the session zone (UTC)."""
    return F.date_format(F.col(c), "yyyy-MM")


@dataclass
class Models:
    dim: DataFrame
    fact: DataFrame  # the fact plus batch_id of the order state

    @property
    def fact_orders(self) -> DataFrame:
        return self.fact.select(*FACT_COLUMNS)

    @property
    def revenue_by_city(self) -> DataFrame:
        return revenue_by(self.fact, "customer_city_at_order")


def build_models(orders: DataFrame, products: DataFrame, history: DataFrame) -> Models:
    dim = dimension(history)
    return Models(dim=dim, fact=fact_orders(orders, products, dim, carry=("batch_id",)))


def lacking() -> F.Column:
    """What a fact row did not find: a customer version valid at its time, a product, or both."""
    missing = {"customer_version": "customer_version_key", "product": "product_name"}
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in missing.items()]))


# The checks of the quality gate, in order: (name, stage).
SOURCE_CHECKS = (
    "unique:customers.customer_id",
    "not_null:customers.customer_id",
    "not_null:customers.updated_at",
    "unique:orders.order_id",
    "not_null:orders.order_id",
    "unique:products.product_id",
    "not_null:products.product_id",
)
MODEL_CHECKS = (
    "unique:dim_customer_scd2.customer_version_key",
    "not_null:dim_customer_scd2.customer_version_key",
    "not_null:dim_customer_scd2.customer_id",
    "unique:fact_orders.order_id",
    "not_null:fact_orders.order_id",
    "not_null:fact_orders.customer_version_key",
    "not_null:fact_orders.product_name",
    "one_current_customer",
    "no_overlapping_versions",
    "reconcile_orders",
)


def table_violations(table: DataFrame, name: str, unique: str, not_null: list[str]) -> DataFrame:
    """Repeated values of one column and nulls of others, as (check_name, violations), in one pass over the table."""
    groups = table.groupBy(F.col(unique).cast("string").alias("_value")).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null]
    )
    repeated = F.count_if(F.col("_value").isNotNull() & (F.col("_copies") > 1))
    nulls = [F.coalesce(F.sum(f"_null_{c}"), F.lit(0)) for c in not_null]
    names = [f"unique:{name}.{unique}", *[f"not_null:{name}.{c}" for c in not_null]]
    counts = groups.agg(F.array(repeated, *nulls).alias("_counts"))
    return counts.select(F.posexplode("_counts").alias("_i", "violations")).select(
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_i") + 1).alias("check_name"), "violations"
    )


def check_violations(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Violation count of one named check of whole models, as a one-row DataFrame (check_name, violations)."""
    if name == "one_current_customer":
        bad = Q.one_current(tables["dim_customer_scd2"])
    elif name == "no_overlapping_versions":
        bad = Q.no_overlap(tables["dim_customer_scd2"])
    elif name == "reconcile_orders":
        fact = tables["fact_orders"]
        if "held_orders" in tables:
            fact = fact.unionByName(tables["held_orders"])
        bad = Q.reconcile(tables["orders"], fact)
    else:
        raise KeyError(name)
    return bad.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def gate(names: tuple[str, ...], stage: str, tables: dict[str, DataFrame]) -> DataFrame:
    """check_name, stage, violations, passed for the named checks, as one plan.

    The uniqueness and null checks of a table share one pass over it. Orders that `tables`
    names as held_orders count as part of the fact when totals are reconciled.
    """
    unique: dict[str, str] = {}
    columns: dict[str, list[str]] = {}
    for n in names:
        kind, _, target = n.partition(":")
        table, _, column = target.partition(".")
        if kind == "unique":
            unique[table] = column
        elif kind == "not_null":
            columns.setdefault(table, []).append(column)
    parts = [table_violations(tables[t], t, c, columns.get(t, [])) for t, c in unique.items()]
    parts += [
        Q.null_counts(tables[t], own).select(F.concat(F.lit(f"not_null:{t}."), "column_name").alias("check_name"), F.col("null_rows").alias("violations"))
        for t, own in columns.items()
        if t not in unique
    ]
    parts += [check_violations(n, tables) for n in names if ":" not in n]
    return functools.reduce(DataFrame.unionByName, parts).select(
        "check_name", F.lit(stage).alias("stage"), "violations", (F.col("violations") == 0).alias("passed")
    )
