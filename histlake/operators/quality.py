"""Data-quality checks. Each returns the offending rows; empty means pass."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicates(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of `column` occurring more than once: value, copies."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def null_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One aggregate pass: (column_name, null_rows) per column."""
    cols = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("_c")
    ).select("_c.*")


def one_current(dim: DataFrame) -> DataFrame:
    """Customers with zero or several current versions."""
    return (
        dim.groupBy("customer_id")
        .agg(F.count_if(F.col("is_current")).alias("current_versions"))
        .filter(F.col("current_versions") != 1)
    )


EMPTY_OR_INVERTED = "empty_or_inverted"
OVERLAP = "overlap"


def no_overlap(dim: DataFrame) -> DataFrame:
    """Empty or inverted ranges, and versions overlapping their successor; gaps pass."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    with_next = dim.select("customer_id", "valid_from", "valid_to", F.lead("valid_from").over(w).alias("next_from"))
    empty = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    overlap = F.col("next_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("next_from")))
    problem = F.when(empty, F.lit(EMPTY_OR_INVERTED)).when(overlap, F.lit(OVERLAP))
    return with_next.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def reconcile(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """One row when row counts or amount totals differ between state and fact.

    Each side is one global aggregate; the fact's totals enter the state's
    single row as scalar subqueries.
    """
    amount = F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(30,2)")
    fact_rows = fact.agg(F.count(F.lit(1))).scalar()
    fact_amount = fact.agg(amount).scalar()
    both = orders.agg(F.count(F.lit(1)).alias("silver_rows"), amount.alias("silver_amount")).select(
        "silver_rows", fact_rows.alias("fact_rows"), "silver_amount", fact_amount.alias("fact_amount")
    )
    return both.filter(
        (F.col("silver_rows") != F.col("fact_rows")) | (F.col("silver_amount") != F.col("fact_amount"))
    )


def orphans(fact: DataFrame) -> DataFrame:
    """Fact rows without a product or without a customer version."""
    return fact.filter(F.col("customer_version_key").isNull() | F.col("product_name").isNull()).select(
        "order_id",
        "customer_id",
        "product_id",
        "ordered_at",
        F.col("customer_version_key").isNull().alias("missing_customer"),
        F.col("product_name").isNull().alias("missing_product"),
    )
