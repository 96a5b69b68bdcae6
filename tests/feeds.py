"""Feed tables for tests."""

from histlake.contracts import CONTRACTS


def feed(spark, entity, rows):
    """A feed DataFrame (batch_id + contract fields, all strings) from tuples."""
    fields = CONTRACTS[entity].fields
    schema = ", ".join(f"{c} string" for c in ("batch_id", *fields))
    return spark.createDataFrame(rows, schema)
