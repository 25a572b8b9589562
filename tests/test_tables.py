"""Output tables stay consistent under failed writes, replayed batches and concurrent writers."""

from types import SimpleNamespace

import pytest

from tallystick.files import Folder
from tallystick.runtime import shared_folder
from tallystick.sources.tables import (
    AppendTable,
    KeyedTable,
    SortedRuns,
    VersionedTable,
)
from tests.support import create_df, count_scanned_rows, read_parquet_rows

ID_SCHEMA = {"id": "bigint"}
KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replayed_batch_is_not_rewritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ID_SCHEMA)
    assert ids(table.read()) == []
    table.append(spark.range(2), batch=0)
    assert ids(table.append(spark.range(50), batch=0)) == [0, 1]


def test_backfills_and_stream_appends_track_batch_ids_and_keys_separately(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(2), batch=0)
    table.backfill(spark.range(1, 3), "id")
    table.backfill(spark.range(1, 4), "id")
    table.append(spark.range(8, 9), batch=1)
    assert (
        ids(table.read())
        == sorted(row["id"] for row in read_parquet_rows(tmp_path))
        == [0, 1, 1, 2, 3, 8]
    )


def test_index_lookup_scans_few_directories_and_rows_after_many_batches(
    spark, tmp_path
):
    table = AppendTable(spark, f"{tmp_path}/rows", ID_SCHEMA)
    index = SortedRuns(table, f"{tmp_path}/index", ["id"], ["id"], fan_in=7)
    for batch_id in range(50):
        table.append(spark.range(batch_id, 2_000_000, 50, numPartitions=1))
        index.merge_up_to(batch_id)
    assert index.parts() == ([48], [49]) and index.parts(before=16) == (
        [13, 6],
        [15, 14],
    )
    matched_df = index.read(*index.parts(), matching=spark.range(1, 3_000_000, 999_999))
    assert ids(matched_df) == [1, 1_000_000, 1_999_999]
    assert count_scanned_rows(matched_df) < 2_000_000 / 15


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).selectExpr("if(id < 90, id, raise_error('halfway')) AS id")
        )
    assert ids(table.read()) == [0, 1, 2]
    assert len(read_parquet_rows(tmp_path)) == 3


def test_conflicting_concurrent_write_fails_and_commits_no_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ID_SCHEMA)

    def write_with_concurrent_append(path: str) -> None:
        spark.range(10, 20).write.parquet(path)
        table.append(spark.range(2))

    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).publish("batch", 0, write_with_concurrent_append)
    assert ids(table.read()) == [0, 1]


def test_upserts_deletes_and_compaction(spark, tmp_path):
    def create_kv_df(**values: int | None):
        return create_df(
            spark,
            KEY_VALUE_SCHEMA,
            ({"key": key, "value": value} for key, value in values.items()),
        )

    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    table.upsert(create_kv_df(a=1, b=2, c=3))
    table.upsert(create_kv_df(a=None), removed=create_kv_df(b=None))
    table.upsert(create_kv_df(b=4), removed=create_kv_df(c=None))
    assert dict(table.read().collect()) == {"a": None, "b": 4}
    assert dict(table.read(before=2).collect()) == {"a": None, "c": 3}
    assert dict(
        table.read(before=1, matching=create_kv_df(b=0, z=0).select("key")).collect()
    ) == {"b": 2}
    assert not any(
        "batch=0" in path or "batch=1" in path for path in table.read().inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
