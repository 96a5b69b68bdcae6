"""Canonical row encoding and order-independent content digests.

The canonical line of a record is a compact JSON object with the contract
fields as keys in ascending order and each value the raw string or null.
Landing stores these lines, and digests are computed over them, so a batch's
identity does not depend on row order, partitioning or file layout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Escapes that the JSON writer shortens but the canonical form spells as \u00XX.
# Each pattern only matches a backslash that is itself not escaped.
_SHORT_ESCAPES = ((r"(?<!\\)((?:\\\\)*)\\b", "$1\\\\u0008"), (r"(?<!\\)((?:\\\\)*)\\f", "$1\\\\u000C"))


def canonical_line(fields: Sequence[str], record: str | None = None) -> Column:
    """JSON text of the given string columns (or fields of the struct `record`), keys sorted, nulls written as null."""
    ordered = sorted(fields)
    line = F.to_json(
        F.struct(*[F.col(f"{record}.{f}" if record else f).cast("string").alias(f) for f in ordered]),
        {"ignoreNullFields": "false"},
    )
    fixed = line
    for pattern, replacement in _SHORT_ESCAPES:
        fixed = F.regexp_replace(fixed, pattern, replacement)
    # The rewrite is only needed, and only run, on the rare lines holding such an escape.
    return F.when(line.contains("\\b") | line.contains("\\f"), fixed).otherwise(line)


# Hex digits of the line hash that name a bucket. Each of the 4096 buckets of a group is
# digested on its own, in a few megabytes even for a billion lines.
BUCKET_DIGITS = 3

# Digest of a group with no lines: that of an empty bucket.
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def multiset_digest(lines: DataFrame, group_cols: Sequence[str], line_col: str = "line") -> DataFrame:
    """Rows and SHA-256 multiset digest of `line_col` per group.

    Each distinct line's hash is paired with its multiplicity, so repeats count
    and pairs cannot cancel. Hashes are dealt by prefix into buckets in one shuffle,
    32 bytes a line; a bucket's digest is the SHA-256 of its sorted pairs, a group's
    that of its sorted buckets. Returns `group_cols` + rows (bigint) + digest
    (64 lowercase hex), one row per group that has lines.
    """
    keys = list(group_cols)
    name = F.sha2(F.col(line_col), 256)
    hashed = lines.select(*keys, F.unhex(name).alias("_hash"))
    bucket = F.substring(F.hex("_hash"), 1, BUCKET_DIGITS)
    dealt = hashed.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    counted = dealt.groupBy(*keys, "_bucket", "_hash").agg(F.count(F.lit(1)).alias("rows"))
    pair = F.concat(F.hex("_hash"), F.lit(":"), F.col("rows").cast("string"))
    digest = lambda items: F.sha2(F.concat_ws(",", F.array_sort(F.collect_list(items))), 256).alias("_digest")
    buckets = counted.groupBy(*keys, "_bucket").agg(F.sum("rows").alias("rows"), digest(pair))
    item = F.concat("_bucket", F.lit(":"), "_digest")
    return buckets.groupBy(*keys).agg(F.sum("rows").alias("rows"), digest(item)).select(*keys, "rows", F.col("_digest").alias("digest"))


def grid_digests(lines: DataFrame, grid: DataFrame, group_cols: Sequence[str] = ("batch_id", "entity")) -> DataFrame:
    """rows and digest for every group of `grid`, groups without lines included."""
    keys = list(group_cols)
    digests = multiset_digest(lines, keys)
    return grid.join(digests, keys, "left").select(
        *keys,
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("digest", F.lit(EMPTY_DIGEST)).alias("digest"),
    )
