"""Spark session and sample data fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import SparkSession

from tallystick import settings
from tallystick.llm import hamming_join, line_dedup, substring_dedup, token_counts
from tests.support import read_input_rows


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-input code paths on small data: no broadcasts, and every group is split."""
    session = spark.newSession()
    overrides = {
        settings.MIN_SLICE_ROWS: 4,
        settings.BROADCAST_BYTES: 1,
        hamming_join.FINGERPRINTS_PER_SHARD: 8,
        line_dedup.CROWD_LINES: 1,
        substring_dedup.CHUNK_BYTES: 500,
        token_counts.SUMMARIES_PER_MERGE: 2,
    }
    for setting, value in overrides.items():
        session.conf.set(setting.name, str(value))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(params=["spark", "crowded"])
def each_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_docs(sample_dir: str) -> list[tuple[int, str | None]]:
    return [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample_dir, "documents")
    ]
