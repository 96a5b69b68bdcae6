"""Jobs over the Gold models rebuilt from current state and history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histlake.operators import gold as G
from histlake.operators import quality as Q
from histlake.operators import temporal as T
from histlake.operators.joins import keyed_join
from histlake.plans import common
from histlake.plans.history import correct_history
from histlake.plans.replay import Replay, keep
from histlake.plans.state import state_output


@dataclass
class Warehouse:
    """State, history and Gold after the applied batches."""

    replay: Replay
    customers: DataFrame
    orders: DataFrame
    products: DataFrame
    models: G.Models

    def tables(self) -> dict[str, DataFrame]:
        """The tables the quality checks read, by name."""
        return {
            "customers": self.customers,
            "orders": self.orders,
            "products": self.products,
            "dim_customer_scd2": self.models.dim,
            "fact_orders": self.models.fact_orders,
        }


def warehouse(spark: SparkSession, tables_dir: str, shared: bool = False) -> Warehouse:
    """State and Gold of the applied batches.

    With `shared`, for jobs that run several checks over the same tables,
    the state, dimension and fact are persisted once instead of being
    rebuilt by every check.
    """
    r = common.replay(spark, tables_dir)
    orders = state_output(r.state("orders"), "orders")
    products = state_output(r.state("products"), "products")
    customers = state_output(r.state("customers"), "customers")
    if shared:
        orders, products, customers = keep(orders), keep(products), keep(customers)
    models = G.build_models(orders, products, r.history())
    if shared:
        models = G.Models(dim=keep(models.dim), fact=keep(models.fact))
    return Warehouse(r, customers, orders, products, models)


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current order with its current product and its customer version at order time."""
    return warehouse(spark, tables_dir).models.fact_orders


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and revenue by the city the customer lived in when ordering."""
    return warehouse(spark, tables_dir).models.revenue_by_city


def revenue_by_tier_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, revenue and distinct customers by tier held at order time."""
    fact = warehouse(spark, tables_dir).models.fact
    return fact.groupBy("customer_tier_at_order").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").cast(G.REVENUE).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def revenue_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly order count and revenue per city at order time."""
    fact = warehouse(spark, tables_dir).models.fact
    return G.revenue_by(fact, G.month_of("ordered_at").alias("month"), "customer_city_at_order").select(
        "month", "customer_city_at_order", "order_count", "revenue"
    )


def revenue_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly order count, units and revenue per current product category."""
    fact = warehouse(spark, tables_dir).models.fact
    return fact.groupBy(G.month_of("ordered_at").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("order_amount").cast(G.REVENUE).alias("revenue"),
    )


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordering customer: orders, revenue, first and last order, current city and tier.

    The fact is aggregated to one row per customer before the join to the
    current versions, so the hot account costs one row there.
    """
    lh = warehouse(spark, tables_dir)
    per_customer = lh.models.fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount").cast(G.REVENUE).alias("revenue"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
    )
    current = lh.models.dim.filter(F.col("is_current")).select(
        "customer_id",
        F.col("city").alias("current_city"),
        F.col("tier").alias("current_tier"),
        F.col("is_deleted").alias("current_deleted"),
    )
    return per_customer.join(current, "customer_id", "left")


def orders_per_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue the point-in-time join gives each customer version."""
    lh = warehouse(spark, tables_dir)
    per_version = (
        lh.models.fact.filter(F.col("customer_version_key").isNotNull())
        .groupBy("customer_version_key")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_amount").alias("_revenue"))
    )
    return lh.models.dim.join(per_version, "customer_version_key", "left").select(
        "customer_id",
        "valid_from",
        "valid_to",
        "is_deleted",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("_revenue", F.lit(0)).cast(G.REVENUE).alias("revenue"),
    )


def restated_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue by city as published, beside those under the corrected customer history."""
    fact = warehouse(spark, tables_dir).models.fact
    published = fact.select("customer_id", "ordered_at", "order_amount", F.col("customer_city_at_order").alias("published"))
    corrected = T.dimension(correct_history(spark, tables_dir))
    both = T.point_in_time_by_order(published, corrected)
    amount, nothing = F.col("order_amount").cast(G.REVENUE), F.lit(0).cast(G.REVENUE)
    sides = [
        F.struct(F.col(city).alias("city"), F.lit(i).alias("side"), F.when(F.lit(i == 0), amount).otherwise(nothing).alias("published"), F.when(F.lit(i == 1), amount).otherwise(nothing).alias("corrected"))
        for i, city in enumerate(("published", "customer_city_at_order"))
    ]
    return both.select(F.inline(F.array(*sides))).groupBy("city").agg(
        F.count_if(F.col("side") == 0).alias("published_orders"),
        F.sum("published").cast(G.REVENUE).alias("published_revenue"),
        F.count_if(F.col("side") == 1).alias("corrected_orders"),
        F.sum("corrected").cast(G.REVENUE).alias("corrected_revenue"),
    )


#: Days compared on either side of a tier change.
AROUND = 30


def spend_around_tier_change(spark: SparkSession, tables_dir: str, days: int = AROUND) -> DataFrame:
    """Orders and revenue in the days before and after tier changes, by the tiers left and entered.

    Only changes whose days on both sides lie within the applied batches count. The
    figures are differences of running totals at three instants for each change, so
    overlapping changes cost no pair of order and change.
    """
    lh = warehouse(spark, tables_dir)
    order = Window.partitionBy("customer_id").orderBy("valid_from")
    steps = lh.models.dim.select(
        "customer_id", F.col("tier").alias("from_tier"), F.lead("tier").over(order).alias("to_tier"), F.lead("valid_from").over(order).alias("t")
    ).filter("from_tier != to_tier")
    span = F.expr(f"INTERVAL {days} DAYS")
    applied = lh.replay.batches.filter(F.col("seq") < lh.replay.limit())
    first, last = applied.agg(F.min("window_start")).scalar(), applied.agg(F.max("window_end")).scalar()
    changes = steps.filter((F.col("t") - span >= first) & (F.col("t") + span <= last))
    points = changes.select("*", F.posexplode(F.array(F.col("t") - span, F.col("t"), F.col("t") + span)).alias("place", "point"))
    totals = T.totals_before(points, lh.orders, "customer_id", "ordered_at", "order_amount")
    # A total enters its side with a plus where the side ends and with a minus where it starts.
    sign = {"before": F.when(F.col("place") == 1, 1).when(F.col("place") == 0, -1).otherwise(0), "after": F.when(F.col("place") == 2, 1).when(F.col("place") == 1, -1).otherwise(0)}
    figures = []
    for side, s in sign.items():
        figures.append(F.sum(s * F.col("n")).cast("bigint").alias(f"orders_{side}"))
        figures.append(F.sum(F.when(s > 0, F.col("total")).when(s < 0, -F.col("total")).otherwise(0)).cast(G.REVENUE).alias(f"revenue_{side}"))
    return totals.groupBy("from_tier", "to_tier").agg(F.count_if(F.col("place") == 1).alias("changes"), *figures)


def tombstone_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed while their customer's version was a tombstone."""
    lh = warehouse(spark, tables_dir)
    tombs = lh.models.dim.filter(F.col("is_deleted")).select(
        "customer_id", F.col("valid_from").alias("tombstone_from"), F.col("valid_to").alias("tombstone_to")
    )
    orders = lh.orders.select("order_id", "customer_id", "ordered_at", "order_amount")
    cond = (F.col("ordered_at") >= F.col("tombstone_from")) & (
        F.col("tombstone_to").isNull() | (F.col("ordered_at") < F.col("tombstone_to"))
    )
    return keyed_join(orders, tombs, "customer_id", "inner", cond)


def orphan_rate_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch that set the order: fact orders lacking a customer version or a product."""
    fact = warehouse(spark, tables_dir).models.fact
    missing_c = F.col("customer_version_key").isNull()
    missing_p = F.col("product_name").isNull()
    return fact.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(missing_c).alias("missing_customer"),
        F.count_if(missing_p).alias("missing_product"),
        (F.count_if(missing_c | missing_p) / F.count(F.lit(1))).cast("double").alias("missing_share"),
    )


# log2 of the HLL sketch's buckets: about 0.8 % relative standard error, and
# coupon lists keep small groups exact.
HLL_LG_K = 14


def approx_customers_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per city at order time and month.

    HLL sketches merge map-side, so no task sees a group's distinct values.
    """
    fact = warehouse(spark, tables_dir).models.fact
    return fact.groupBy(G.month_of("ordered_at").alias("month"), "customer_city_at_order").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K))).cast("bigint").alias("customers_approx"),
    )


# Rank accuracy of the quantile sketch: 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amounts per city at order time."""
    fact = warehouse(spark, tables_dir).models.fact.filter(F.col("order_amount").isNotNull())
    q = F.percentile_approx(F.col("order_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return fact.groupBy("customer_city_at_order").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "customer_city_at_order",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: versions, customers, current and tombstoned customers, facts, revenue."""
    lh = warehouse(spark, tables_dir)
    per_customer = lh.models.dim.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.count_if("is_current").alias("_current"),
        F.count_if(F.col("is_current") & F.col("is_deleted")).alias("_tomb"),
    )
    facts = lh.models.fact
    return per_customer.agg(
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("history_rows"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_current"), F.lit(0)).cast("bigint").alias("current_customers"),
        F.coalesce(F.sum("_tomb"), F.lit(0)).cast("bigint").alias("tombstones"),
        F.coalesce(F.max("_versions"), F.lit(0)).cast("bigint").alias("max_versions"),
    ).select(
        "*",
        facts.agg(F.count(F.lit(1))).scalar().alias("fact_rows"),
        facts.agg(F.coalesce(F.sum("order_amount"), F.lit(0)).cast(G.REVENUE)).scalar().alias("total_revenue"),
    )


UNIQUE_TESTS = (
    ("customers", "customer_id"),
    ("orders", "order_id"),
    ("products", "product_id"),
    ("dim_customer_scd2", "customer_version_key"),
    ("fact_orders", "order_id"),
)
NOT_NULL_TESTS = (
    ("customers", "customer_id"),
    ("customers", "updated_at"),
    ("orders", "order_id"),
    ("products", "product_id"),
    ("dim_customer_scd2", "customer_version_key"),
    ("dim_customer_scd2", "customer_id"),
    ("fact_orders", "order_id"),
    ("fact_orders", "customer_version_key"),
    ("fact_orders", "product_name"),
)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated key values in the state and Gold tables."""
    tables = warehouse(spark, tables_dir, shared=True).tables()
    out = None
    for table, column in UNIQUE_TESTS:
        part = Q.duplicates(tables[table], column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "copies"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the nine required columns, zeros included."""
    tables = warehouse(spark, tables_dir, shared=True).tables()
    out = None
    for table in dict.fromkeys(t for t, _ in NOT_NULL_TESTS):
        cols = [c for t, c in NOT_NULL_TESTS if t == table]
        part = Q.null_counts(tables[table], cols).select(F.lit(table).alias("table_name"), "column_name", "null_rows")
        out = part if out is None else out.unionByName(part)
    return out


def check_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row when the fact's order count or amount total differs from the state's."""
    lh = warehouse(spark, tables_dir)
    return Q.reconcile(lh.orders, lh.models.fact_orders)


def check_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact orders without a product or a customer version at order time."""
    return Q.orphans(warehouse(spark, tables_dir).models.fact_orders)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven source checks and ten model checks with their violation counts."""
    tables = warehouse(spark, tables_dir, shared=True).tables()
    return G.gate(G.SOURCE_CHECKS, "source", tables).unionByName(G.gate(G.MODEL_CHECKS, "model", tables))
