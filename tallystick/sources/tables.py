"""Parquet tables with atomic, idempotent writes that can be retried without losing or duplicating rows.

Every write is staged in a hidden directory and committed by renaming it to a numbered one, so readers
never see partial output. A committed number is never rewritten, which makes micro-batch replays
idempotent. Nothing is overwritten or deleted. The file system must support atomic directory renames,
and each table supports one writer at a time, plus one concurrent backfill writer.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystick.files import Folder
from tallystick.operators.keyed import last_per_key, bloom_prefilter, union_all
from tallystick.schemas import to_ddl

# Maximum number of keys to look up individually in sorted files before falling back to a range scan.
_MAX_POINT_LOOKUPS = 256


class _NumberedDirectories:
    """Base class for tables stored as write-once subdirectories named ``<label>=<number>``."""

    label: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Mapping[str, str],
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark, self.columns = spark, dict(schema)
        self.folder = Folder(spark, path)
        self._format = file_format
        self._partition_by = list(partition_by) or None

    def numbers(self) -> list[int]:
        """Return the committed batch or version numbers in ascending order."""
        return self.folder.numbers(self.label)

    def next_number(self) -> int:
        return max([-1, *self.numbers()]) + 1

    def read_numbers(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the rows of the given batches or versions."""
        if not commit_ids:
            null_exprs = (
                f"cast(NULL AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        paths = [
            f"{self.folder.path}/{self.label}={commit_id}" for commit_id in commit_ids
        ]
        reader = (
            self.spark.read.format(self._format)
            .schema(to_ddl(self.columns))
            .option("mode", "FAILFAST")
        )
        if self._partition_by:
            return reader.load(paths, basePath=self.folder.path).selectExpr(
                *self.columns
            )
        return reader.load(paths)

    def _publish_once(self, rows: DataFrame, commit_id: int | None) -> DataFrame:
        if commit_id is None:
            return self.publish(rows, self.next_number())
        is_replay = self.folder.contains(f"{self.label}={commit_id}")
        return (
            self.read_numbers([commit_id])
            if is_replay
            else self.publish(rows, commit_id)
        )

    def publish(self, rows: DataFrame, commit_id: int) -> DataFrame:
        """Commit ``rows`` under ``commit_id``, which must be unused, and return the stored rows."""
        if rows.columns != list(self.columns):
            rows = rows.selectExpr(*self.columns)
        write_fn = partial(
            rows.write.save, format=self._format, partitionBy=self._partition_by
        )
        self.folder.publish(self.label, commit_id, write_fn)
        return self.read_numbers([commit_id])


class AppendTable(_NumberedDirectories):
    """An append-only table. Any Parquet reader can read its directory directly."""

    label = "batch"

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Commit ``rows`` as the given or next batch, and return that batch's stored rows."""
        return self._publish_once(rows, batch)

    def backfill(self, rows: DataFrame, key: str) -> DataFrame:
        """Append the rows whose unique ``key`` was not stored by an earlier backfill.

        Backfill batch ids count down from -1, so they never collide with those of a stream writing to the
        same table. Rows are not deduplicated against the stream's rows, which use a different key space.
        """
        backfill_ids = [batch_id for batch_id in self.numbers() if batch_id < 0]
        new_df = rows.join(
            self.read_numbers(backfill_ids).selectExpr(key), key, "left_anti"
        )
        return self.publish(new_df, min(backfill_ids, default=0) - 1)

    def read(self) -> DataFrame:
        return self.read_numbers(self.numbers())


class VersionedTable(_NumberedDirectories):
    """A table stored as full snapshots. The highest version is the current one."""

    label = "version"

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``rows`` as the given or next version, and return that version's stored rows."""
        return self._publish_once(rows, version)

    def newest(self, before: int | None = None) -> list[int]:
        """Return the latest version number (below ``before``, if given) in a list, which is empty if there is none."""
        return [
            version for version in self.numbers() if before is None or version < before
        ][-1:]

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_numbers(self.newest(before))


def _build_balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced tree of ORs.

    Parquet skips pages using each term of an OR, but only the min/max range of an IN list.
    """
    mid = len(conditions) // 2
    return (
        _build_balanced_or(conditions[:mid]) | _build_balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )


class SortedRuns:
    """An LSM-style index over selected columns of an ``AppendTable``, for key lookups without scanning every batch.

    Every ``fan_in`` batches are compacted into a run sorted by ``keys``, every ``fan_in`` such runs into a
    larger one, and so on. Read and write amplification therefore grow only logarithmically with the
    number of batches. ``reduce_fn`` can reduce a run's rows before they are written.
    """

    def __init__(
        self,
        table: AppendTable,
        path: str,
        columns: Sequence[str],
        keys: Sequence[str],
        fan_in: int = 8,
        reduce_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._table = table
        self._keys = list(keys)
        self._fan_in = fan_in
        self._condense = reduce_fn
        self._runs = VersionedTable(
            table.spark, path, {name: table.columns[name] for name in columns}
        )

    def _span(self, last_batch_id: int) -> int:
        """Return the number of batches in the run that ends at ``last_batch_id``."""
        span = 1
        while (last_batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the ids of the runs and uncompacted batches that cover all batches (below ``before``, if given)."""
        compacted_ids = set(self._runs.numbers())
        run_ids = []
        batch_ids = []
        for batch_id in reversed(self._table.numbers()):
            if before is None or batch_id < before:
                (run_ids if batch_id in compacted_ids else batch_ids).append(batch_id)
                before = (
                    batch_id
                    + 1
                    - (self._span(batch_id) if batch_id in compacted_ids else 1)
                )
        return run_ids, batch_ids

    def merge_up_to(self, batch: int) -> None:
        """Compact the run that ends at a committed batch, if one is due. Skipping this only affects performance."""
        if (span := self._span(batch)) > 1:
            rows = self.read(
                *(
                    [n for n in part_ids if n > batch - span]
                    for part_ids in self.parts(batch + 1)
                )
            )
            self._runs.replace(self._condense(rows).orderBy(*self._keys), batch)

    def read(
        self,
        run_ids: Sequence[int],
        batch_ids: Sequence[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given runs and batches, as returned by ``parts``.

        ``matching`` holds values of the leading key columns to filter by. The filter is approximate, so a
        few non-matching rows may remain.
        """
        rows = self._table.read_numbers(batch_ids).select(*self._runs.columns)
        if run_ids:
            rows = rows.union(self._runs.read_numbers(run_ids))
            rows = rows if matching is None else rows.filter(self._covers(matching))
        return (
            bloom_prefilter(rows, matching)
            if matching is not None and (run_ids or batch_ids)
            else rows
        )

    def _covers(self, matching: DataFrame) -> Column:
        """Build a pushdown predicate on the first key column to skip files and pages with no matching values."""
        key_col = col(self._keys[0])
        key_values = (
            matching.select(key_col).distinct().limit(_MAX_POINT_LOOKUPS + 1).collect()
        )
        if len(key_values) > _MAX_POINT_LOOKUPS:
            return key_col.isNull() | key_col.between(
                *matching.agg(F.min(key_col), F.max(key_col)).first()
            )
        return _build_balanced_or(
            [
                key_col.isNull(),
                *(key_col == value for (value,) in key_values if value is not None),
            ]
        )


class KeyedTable:
    """A merge-on-read table with one current row per key. An upsert writes only the changed rows.

    Reads return the latest change for each key. Changes are compacted into sorted runs every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Mapping[str, str],
        keys: Sequence[str],
        compact_every: int = 8,
    ):
        self.columns = dict(schema)
        self._keys = list(keys)
        changelog_schema = {**schema, "changed_in": "bigint", "removed": "boolean"}
        self._changes = AppendTable(spark, f"{path}/changes", changelog_schema)
        self._history = SortedRuns(
            self._changes,
            f"{path}/compacted",
            list(changelog_schema),
            keys,
            compact_every,
            self._newest,
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return last_per_key(changes_df, self._keys, "changed_in")

    def batches(self) -> list[int]:
        """Return the batch ids of all committed upserts in ascending order."""
        return self._changes.numbers()

    def upsert(
        self,
        rows: DataFrame,
        batch: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique per key, and delete the keys in ``removed``, which must not overlap them."""
        if batch is None:
            batch = self._changes.next_number()
        change_dfs = [
            rows.selectExpr(
                *self.columns, f"{batch}L AS changed_in", "false AS removed"
            )
        ]
        if removed is not None:
            change_dfs.append(
                removed.selectExpr(
                    *self._keys, f"{batch}L AS changed_in", "true AS removed"
                )
            )
        self._changes.append(union_all(change_dfs), batch)
        self._history.merge_up_to(batch)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot as of just before batch ``before``.

        ``matching`` holds values of the leading key columns to filter by before the merge. The filter is
        approximate, so a few other keys may remain.
        """
        run_ids, batch_ids = self._history.parts(before)
        rows = self._history.read(run_ids, batch_ids, matching)
        if len(run_ids) + len(batch_ids) > 1:
            rows = self._newest(rows)
        return rows.filter("NOT removed").selectExpr(*self.columns)


def save_version(rows: DataFrame, path: str, **layout) -> DataFrame:
    """Commit ``rows`` as the next version of the table at ``path`` and return the stored rows."""
    return VersionedTable(rows.sparkSession, path, dict(rows.dtypes), **layout).replace(
        rows
    )
