"""Canonical lines, multiset digests, landing and verification."""

import pytest
from pyspark.sql import functions as F

from histlake.functions.encoding import EMPTY_DIGEST, canonical_line, grid_digests, multiset_digest
from histlake.plans.lake import verify_lake
from histlake.plans.pipeline import Lake


def test_canonical_line_escapes(spark):
    # Made-up values with quotes, backslashes and control characters.
    df = spark.createDataFrame([('a"b\\c\td\ne\rf\bg\fh\x01é中', None)], "b string, a string")
    line = df.select(canonical_line(["b", "a"]).alias("l")).first().l
    assert line == '{"a":null,"b":"a\\"b\\\\c\\td\\ne\\rf\\u0008g\\u000Ch\\u0001é中"}'


def test_escape_rewrite_leaves_escaped_backslashes(spark):
    df = spark.createDataFrame([("x\\bf",)], "a string")
    assert df.select(canonical_line(["a"]).alias("l")).first().l == '{"a":"x\\\\bf"}'


def lines(spark, values, parts=1):
    return spark.createDataFrame([("b", "e", v) for v in values], "batch_id string, entity string, line string").repartition(parts)


def digest(spark, values, parts=1):
    rows = multiset_digest(lines(spark, values, parts), ["batch_id", "entity"]).collect()
    return rows[0].digest if rows else EMPTY_DIGEST


def test_digest_ignores_order_and_partitioning(spark):
    values = [f"v{i}" for i in range(50)] + ["v1", "v1"]
    assert digest(spark, values, 1) == digest(spark, list(reversed(values)), 7)


def test_digest_counts_repeats(spark):
    assert digest(spark, ["a", "b"]) != digest(spark, ["a", "b", "b"])
    assert digest(spark, ["a", "a", "b", "b"]) != digest(spark, ["a", "b"])
    assert digest(spark, ["a"]) != digest(spark, ["b"])


def test_empty_groups_get_the_empty_digest(spark):
    grid = spark.createDataFrame([("b", "e"), ("b", "f")], "batch_id string, entity string")
    got = {r.entity: (r.rows, r.digest) for r in grid_digests(lines(spark, ["x"]), grid).collect()}
    assert got["f"] == (0, EMPTY_DIGEST) and got["e"][0] == 1


def batch(spark, customers, batch_id="b1"):
    rows = [(batch_id, "customers", c) for c in customers] + [(batch_id, "orders", '{"o":1}')]
    return spark.createDataFrame(rows, "batch_id string, entity string, line string")


def test_verify_detects_tampering_and_missing_manifests(spark, scratch):
    lake = Lake(spark, scratch)
    lake.land("b1", 1, batch(spark, ['{"c":1}']))
    lake.land("b2", 2, batch(spark, ['{"c":2}'], "b2"))
    assert {r.status for r in verify_lake(spark, scratch).collect()} == {"ok"}
    # Edit a landed row of b1.
    path = f"{scratch}/bronze/data/batch_id=b1/entity=customers"
    spark.createDataFrame([('{"c":9}',)], "value string").write.mode("overwrite").text(path)
    # Publish landed data of b3 without a manifest.
    spark.createDataFrame([('{"c":3}',)], "value string").write.text(f"{scratch}/bronze/data/batch_id=b3/entity=customers")
    got = {(r.batch_id, r.entity): r.reason for r in verify_lake(spark, scratch).collect()}
    assert got[("b1", "customers")] == "digest_mismatch"
    assert got[("b1", "orders")] is None
    assert got[("b3", None)] == "no_manifest"
    assert got[("b2", "customers")] is None


def test_verify_reports_missing_and_extra_entities(spark, scratch):
    lake = Lake(spark, scratch)
    lake.land("b1", 1, batch(spark, ['{"c":1}']))
    spark.createDataFrame([('{"x":1}',)], "value string").write.text(f"{scratch}/bronze/data/batch_id=b1/entity=returns")
    got = {(r.batch_id, r.entity): r.reason for r in verify_lake(spark, scratch).collect()}
    assert got[("b1", "returns")] == "entity_unexpected"
    assert got[("b1", "products")] is None
