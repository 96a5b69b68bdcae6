import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="histlake-warehouse-"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="histlake-llm-"))
    yield s


@pytest.fixture()
def folder(spark, tmp_path):
    """Writes rows of (doc_id, text) with extra columns as a documents table and returns the folder."""

    def write(rows, **tables):
        schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"
        full = [(i, t, "en" if i and i % 2 else None, "s", None if t is None else len(t), "x", None) for i, t in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/documents.parquet")
        for name, (data, columns) in tables.items():
            spark.createDataFrame(data, columns).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
