"""Helpers for document tables: written intermediates and row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histlake import session


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder."""
    session.prepare(spark)
    return session.table(spark, tables_dir, "documents")


def whole_text(text: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a Parquet table in the shared work folder, read again.

    Later steps then start from files that every executor can read, so the loss
    of an executor costs at most the tasks that ran on it.
    """
    spark = df.sparkSession
    path = session.work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, keys: list[Column], kept: DataFrame) -> DataFrame:
    """The rows of `docs` whose keys occur in `kept`, one row for each key.

    `kept` has one column for each key, in the same order; keys are never null.
    Rows travel as one struct, so no column of `docs` can clash with a key, and
    the text is shuffled once: choosing among repeated rows reuses the
    partitioning of the join. Of repeated rows the one with the smallest hash
    over all columns stays.
    """
    names = [f"key_{i}" for i in range(len(keys))]
    rows = docs.select(F.struct("*").alias("row"), *[k.alias(n) for k, n in zip(keys, names)])
    found = rows.join(kept.toDF(*names).distinct(), names, "left_semi")
    first = Window.partitionBy(*names).orderBy(F.xxhash64("row"))
    return found.withColumn("place", F.row_number().over(first)).where("place = 1").select("row.*")
