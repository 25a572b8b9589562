"""Ordered delivery of a stream in bounded chunks, independent of the input file layout.

Spark forms micro-batches by file modification time. An order-sensitive job instead reads all available
files, and a ``Sequencer`` splits them into consecutive ranges of a position such as ``seq``. It buffers
rows that a slower source could still precede, drops redelivered rows, and rejects late rows. Each batch
plan is written to a write-ahead log before it is applied, so replays are deterministic.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, percentile_approx

from tallystick.files import JsonMetadataLog
from tallystick.operators.keyed import aggregate, first_per_key
from tallystick.runtime import shared_folder, spooled, run_concurrently
from tallystick.sources.tables import AppendTable, VersionedTable

INITIAL_POSITION = -(2**63) - 1

# If a backlog would need more chunks than this, the chunk size grows instead.
_MAX_CHUNKS = 1024


class LateRowError(ValueError):
    """Raised when a row arrives too late to be applied in order, which would give an incorrect result."""


def handle_late_rows(
    late_df: DataFrame,
    key_columns: Sequence[str],
    quarantine_folder: str | None,
    batch_id: int,
) -> None:
    """Append any late rows to ``late_rows`` in ``quarantine_folder``, or raise ``LateRowError`` if it is None."""
    sample_row = late_df.select(*key_columns).first()
    if sample_row and quarantine_folder is None:
        raise LateRowError(
            f"{sample_row} came after rows that follow it; rebuild the output, or use skip_late"
        )
    if sample_row:
        AppendTable(
            late_df.sparkSession, f"{quarantine_folder}/late_rows", dict(late_df.dtypes)
        ).append(late_df, batch_id)


@dataclass(frozen=True)
class OrderingSpec:
    """The row order that a job requires. String fields are SQL expressions over the input rows.

    A ``lane`` is a source that delivers rows in increasing ``position``, and ``identity`` is the unique key
    within a lane. Lanes are independent unless ``limit`` is set, which maps each lane's latest position to a
    global watermark, or None for no watermark. Rows that fail the ``wanted`` filter only advance their lane's
    position. If ``is_strict`` is false, positions increase only per key, and the job must detect late rows itself.
    """

    position: str = "seq"
    identity: tuple[str, ...] = ("seq",)
    lane: str = "''"
    wanted: str = "true"
    limit: Callable[[Mapping[str, int]], int | None] | None = None
    is_strict: bool = True


class OrderedChunk(NamedTuple):
    """The next ``rows`` of a stream, with a chunk ``number`` that is stable across replays.

    ``reached`` maps each lane to the position through which all of its rows have been delivered. ``ahead``
    holds the lookahead rows known to come next, if any.
    """

    rows: DataFrame
    number: int
    reached: dict[str, int]
    ahead: DataFrame | None


class _BatchPlan(NamedTuple):
    """The processing plan for one micro-batch. ``cuts`` holds the inclusive upper bounds that separate chunks."""

    reached: dict[str, int]
    limit: int | None = None
    first_number: int = -1
    cuts: Sequence[int] = ()
    n_held: int = 0
    lowest_known: int | None = None
    has_copies: bool = False


def _chunk_number_sql(cuts: Sequence[int], offset: int = 0) -> str:
    """Build a SQL expression that finds a row's chunk number by binary search over ``cuts``."""
    if not cuts:
        return str(offset)
    mid = len(cuts) // 2
    lower_sql = _chunk_number_sql(cuts[:mid], offset)
    upper_sql = _chunk_number_sql(cuts[mid + 1 :], offset + mid + 1)
    return f"if(_position <= {cuts[mid]}, {lower_sql}, {upper_sql})"


@contextmanager
def _split_into_chunks(
    due: DataFrame, cuts: Sequence[int], columns: Sequence[str]
) -> Iterator[list[DataFrame]]:
    """Yield one DataFrame per chunk. Multiple chunks are staged as partitions to avoid rescanning the backlog."""
    if not cuts:
        yield [due.select(*columns)]
        return
    with spooled(
        due.withColumn("portion", expr(_chunk_number_sql(cuts))), "portions", "portion"
    ) as staged_df:
        yield [
            staged_df.filter(f"portion = {chunk_number}").select(*columns)
            for chunk_number in range(len(cuts) + 1)
        ]


class Sequencer:
    """Orders a stream, keeping state in the job's ``_progress`` folder. ``skip_late`` routes late rows to ``late_rows``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: OrderingSpec,
        portion_rows: int,
        skip_late: bool = False,
    ):
        # Fail fast if the shared folder is not configured, even though only large backlogs use it.
        shared_folder(spark)
        self._spark = spark
        self._folder = folder
        self._order = order
        self._portion_rows = portion_rows
        self._skip_late = skip_late
        self._plans = JsonMetadataLog(spark, f"{folder}/_progress/plans")
        self._finished = JsonMetadataLog(spark, f"{folder}/_progress/finished")
        self._identity = ["_lane", *order.identity]

    def hand_out(
        self,
        df: DataFrame,
        batch_id: int,
        process_chunk: Callable[[OrderedChunk], object],
    ) -> None:
        """Call ``process_chunk`` on each chunk that the micro-batch releases, which may be a single empty chunk."""
        order = self._order
        saved_plan = self._plans.get(batch_id)
        prev_plan = (
            _BatchPlan(**self._plans.get(batch_id - 1)) if batch_id else _BatchPlan({})
        )
        positioned_df = df.selectExpr(
            "*",
            f"string({order.lane}) AS _lane",
            f"bigint({order.position}) AS _position",
        )
        schema = dict(positioned_df.dtypes)
        seen_schema = {name: schema[name] for name in (*self._identity, "_position")}
        seen_table = AppendTable(
            self._spark, f"{self._folder}/_progress/seen", seen_schema
        )
        buffer_table = VersionedTable(
            self._spark, f"{self._folder}/_progress/held", schema
        )

        plan, new_count = (
            (_BatchPlan(**saved_plan), 0)
            if saved_plan
            else self._draft(positioned_df, prev_plan)
        )
        new_df = positioned_df.filter(order.wanted)
        if plan.has_copies:
            new_df = first_per_key(new_df, self._identity, "_position").select(*schema)
        if plan.lowest_known is not None:
            seen_df = seen_table.read_numbers(
                self._batches_since(plan.lowest_known, batch_id)
            )
            new_df = new_df.join(
                seen_df.filter(f"_position >= {plan.lowest_known}"),
                self._identity,
                "left_anti",
            )
            new_df = self._in_time(new_df.select(*schema), prev_plan, batch_id)
        pending_df = (
            new_df.union(buffer_table.read(before=batch_id))
            if prev_plan.n_held
            else new_df
        )
        due_df, buffered_df = pending_df, None
        if plan.limit is not None and plan.limit < max(
            plan.reached.values(), default=INITIAL_POSITION
        ):
            due_df = pending_df.filter(f"_position <= {plan.limit}")
            buffered_df = pending_df.filter(f"_position > {plan.limit}")
        if not saved_plan:
            buffered_count = buffered_df.count() if buffered_df is not None else 0
            plan = plan._replace(
                n_held=buffered_count,
                cuts=self._cuts(due_df, new_count + prev_plan.n_held - buffered_count),
            )
            self._plans.put(batch_id, plan._asdict())
        lookahead_df = (
            buffer_table.replace(buffered_df, batch_id).select(*df.columns)
            if plan.n_held
            else None
        )

        def process_all_chunks() -> None:
            with _split_into_chunks(due_df, plan.cuts, df.columns) as chunks:
                self._take_in_turn(chunks, lookahead_df, plan, process_chunk)

        run_concurrently(
            self._spark, lambda: seen_table.append(new_df, batch_id), process_all_chunks
        )

    def _batches_since(self, position: int, before_batch_id: int) -> list[int]:
        """Return the IDs of earlier micro-batches that may contain a row at or after ``position``."""

        def reaches_position(batch_id: int) -> bool:
            return (
                max(
                    self._plans.get(batch_id)["reached"].values(),
                    default=INITIAL_POSITION,
                )
                >= position
            )

        return list(takewhile(reaches_position, reversed(range(before_batch_id))))

    def _draft(
        self, positioned_df: DataFrame, prev_plan: _BatchPlan
    ) -> tuple[_BatchPlan, int]:
        """Return a micro-batch's plan, without chunk boundaries, and its count of distinct ``wanted`` rows."""
        distinct_df = aggregate(
            positioned_df,
            self._identity,
            at="min(_position)",
            copies=f"count_if({self._order.wanted})",
        )
        lane_stats = aggregate(
            distinct_df,
            ["_lane"],
            low="min(at)",
            high="max(at)",
            size="count_if(copies > 0)",
            copies="max(copies)",
        ).collect()
        lane_positions = dict(prev_plan.reached)
        overlap_starts = []
        for lane, low, high, _, _ in lane_stats:
            if low <= max(
                lane_positions.get(lane, INITIAL_POSITION),
                INITIAL_POSITION if prev_plan.limit is None else prev_plan.limit,
            ):
                overlap_starts.append(low)
            lane_positions[lane] = max(high, lane_positions.get(lane, high))
        watermarks = (
            (INITIAL_POSITION, prev_plan.limit, self._order.limit(lane_positions))
            if self._order.limit
            else ()
        )
        plan = _BatchPlan(
            lane_positions,
            max(
                (watermark for watermark in watermarks if watermark is not None),
                default=None,
            ),
            first_number=prev_plan.first_number + len(prev_plan.cuts) + 1,
            lowest_known=min(overlap_starts, default=None),
            has_copies=any(stats.copies > 1 for stats in lane_stats),
        )
        return plan, sum(stats.size for stats in lane_stats)

    def _in_time(
        self, new_df: DataFrame, prev_plan: _BatchPlan, batch_id: int
    ) -> DataFrame:
        """Handle late rows and return the on-time rows. ``new_df`` must exclude previously seen rows."""
        is_late: Column = lit(False)
        if prev_plan.limit is not None:
            is_late = expr(f"_position <= {prev_plan.limit}")
        elif self._order.is_strict:
            for lane, position in prev_plan.reached.items():
                is_late |= (col("_lane") == lane) & (col("_position") < position)
        handle_late_rows(
            new_df.filter(is_late),
            self._identity,
            self._folder if self._skip_late else None,
            batch_id,
        )
        return new_df.filter(~is_late)

    def _cuts(self, due: DataFrame, row_count: int) -> list[int]:
        num_chunks = min(math.ceil(row_count / self._portion_rows), _MAX_CHUNKS)
        if num_chunks < 2:
            return []
        quantiles = [i / num_chunks for i in range(1, num_chunks)]
        return sorted(
            set(
                due.agg(
                    percentile_approx("_position", quantiles, 50 * num_chunks)
                ).first()[0]
                or ()
            )
        )

    def _take_in_turn(
        self,
        chunks: list[DataFrame],
        buffered_df: DataFrame | None,
        plan: _BatchPlan,
        process_chunk: Callable[[OrderedChunk], object],
    ) -> None:
        upper_bounds = [*plan.cuts, math.inf if plan.limit is None else plan.limit]
        for chunk_number, (chunk_df, upper_bound, lookahead_df) in enumerate(
            zip(chunks, upper_bounds, [*chunks[1:], buffered_df]), plan.first_number
        ):
            if self._finished.get(chunk_number) is None:
                lane_positions = {
                    lane: min(position, upper_bound)
                    for lane, position in plan.reached.items()
                }
                process_chunk(
                    OrderedChunk(chunk_df, chunk_number, lane_positions, lookahead_df)
                )
                self._finished.put(chunk_number, lane_positions)
