"""Exact duplicates by digest, against an index that persists between batches.

Two texts are equal when they are identical once white space is deleted. The
index is a Parquet table of known digests, bucketed and sorted by digest: the distinct
digests of a new batch are compared with it by a sort-merge join that shuffles the batch
only, and the new ones are appended.

Defined cases: a null text counts as empty, and empty texts equal each other; of
equal texts the one with the most code points stays, then the one with the
smallest id (null before all others); a text known from an earlier batch keeps
the document indexed then.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histlake import session
from histlake.llm.rows import documents, keep_rows, whole_text, written

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest(text: str = "text"):
    """SHA-256 of the text without its white space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(whole_text(text), WHITE_SPACE, ""), 256))


class DigestIndex:
    """Digests of all texts seen so far, stored in `path`.

    `path` must be readable by all executors. The number of buckets is fixed when
    the index is created and stored beside it; each should hold no more digests than one
    task can sort. Opening an index with another number fails.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.name = "digest_index_" + hashlib.md5(path.encode()).hexdigest()[:16]
        layout = session.stored(spark, f"{path}-layout", "json", "buckets int")
        if layout is None:
            spark.createDataFrame([(buckets,)], "buckets int").write.json(f"{path}-layout")
        elif layout.first().buckets != buckets:
            raise ValueError(f"the index has {layout.first().buckets} buckets, not {buckets}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT, group_size BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def compared(self, groups: DataFrame) -> DataFrame:
        """digest, keep_id, group_size and is_new for groups of equal texts: known ones keep what the index holds."""
        known = self.spark.table(self.name).select("digest", F.struct("keep_id", "group_size").alias("held"))
        found = groups.repartition(self.buckets, "digest").join(known.hint("merge"), "digest", "left")
        is_new = F.col("held").isNull()
        own = F.struct(F.col("best.doc_id").alias("keep_id"), "group_size")
        return found.select("digest", F.when(is_new, own).otherwise(F.col("held")).alias("held"), is_new.alias("is_new")).select("digest", "held.*", "is_new")

    def add(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """Indexes a batch and tells for each of its documents which one stays.

        Returns doc_id, digest, keep_id, group_size, the number of equal texts in the
        batch that brought the digest, and is_new, whether this batch did.
        """
        rows = written(
            docs.select(
                F.col(doc_id).cast("long").alias("doc_id"), digest(text).alias("digest"), F.char_length(whole_text(text)).alias("chars")
            ),
            "digests",
        )
        best = F.min(F.struct((-F.col("chars")).alias("fewer"), "doc_id"))
        groups = written(self.compared(rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))), "digest-groups")
        new = groups.where("is_new").select("digest", "keep_id", "group_size")
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
        # Adaptive execution can split the partition that holds a very large group.
        return rows.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size", "is_new")


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents of a batch whose text is new, one for each text, with all their columns."""
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    found = index.add(docs).where("is_new AND doc_id <=> keep_id")
    return keep_rows(docs, [digest(), id_key], found.select("digest", id_key))


def fresh_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the session's work folder."""
    return DigestIndex(spark, session.work_dir(spark, "digest-index"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the one that stays of all documents with an equal text."""
    found = fresh_index(spark).add(documents(spark, tables_dir))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
