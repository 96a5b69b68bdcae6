"""The product catalog read from its database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("product_id", "product_name", "category", "updated_at")


def read_catalog(
    spark: SparkSession,
    url: str,
    table: str = "public.products",
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """The four catalog columns, all as strings, from one query snapshot.

    By default a single connection runs one SELECT, which every mainstream
    database answers from one consistent snapshot (the read-only,
    repeatable-read extract the catalog promises). Partitioned reads over
    `partition_column` and `bounds` scale out but use several connections,
    hence several snapshots; use them only for a catalog that is not being
    written during the extract.
    """
    query = f"(SELECT {', '.join(CATALOG_COLUMNS)} FROM {table}) catalog"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query).option("fetchsize", "10000")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds and partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    return reader.load().select(*[F.col(c).cast("string").alias(c) for c in CATALOG_COLUMNS])
