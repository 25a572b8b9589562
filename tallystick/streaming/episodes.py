"""Reconciliation with bounded state: an idle trade expires, and later events with its id start a new episode."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallystick.files import JsonMetadataLog
from tallystick.functions.times import HOUR, MICROS_PER_SECOND
from tallystick.operators.keyed import aggregate, bloom_prefilter
from tallystick.operators.reconciliation import (
    ARRIVAL_ORDER,
    build_state_changes,
    with_status,
)
from tallystick.operators.running import SkewAwareWindow, running_count, lag_value
from tallystick.runtime import cached, run_concurrently
from tallystick.schemas import FEEDS
from tallystick.sources.tables import AppendTable, VersionedTable
from tallystick.streaming.ordering import (
    INITIAL_POSITION,
    OrderingSpec,
    OrderedChunk,
    handle_late_rows,
)
from tallystick.streaming.runner import AVAILABLE_NOW, StreamingJob, Pace

_EPISODE_SCHEMA = {
    "trade_id": "string",
    "first_seq": "bigint",
    "last_seq": "bigint",
    "event_count": "bigint",
    "last_event_at": "timestamp",
    "has_approved_order": "boolean",
    "has_execution": "boolean",
    "settlement_status": "string",
    "custody_status": "string",
    "reconciliation_status": "string",
}


def _drop_nulls(*timestamps: int | None) -> list[int]:
    return [ts for ts in timestamps if ts is not None]


def _min_feed_watermark(reached: Mapping[str, int]) -> int | None:
    return min(reached.values()) if len(reached) == len(FEEDS) else None


class EpisodeTracker(StreamingJob):
    """Sessionizes ``build_lifecycle_events`` output, in seq order, into episodes that expire after ``idle_seconds`` of inactivity.

    Events are processed only up to the slowest feed's watermark, and time is their latest arrival time, never
    the wall clock. An expired episode is written once and evicted, so the state holds only recently active
    trades. ``outlook`` is a provisional view of that state with the buffered events also applied.
    """

    name = "episode-tracker"

    def __init__(
        self, spark: SparkSession, output_dir: str, idle_seconds: int = 48 * HOUR
    ):
        super().__init__(spark, output_dir)
        self.expired = AppendTable(
            spark, f"{output_dir}/expired_episodes", _EPISODE_SCHEMA
        )
        self.open = VersionedTable(
            spark, f"{output_dir}/open_episodes", _EPISODE_SCHEMA
        )
        self.outlook = VersionedTable(
            spark,
            f"{output_dir}/episode_outlook",
            {**_EPISODE_SCHEMA, "expired": "boolean"},
        )
        self._clocks = JsonMetadataLog(spark, f"{output_dir}/_progress/clocks")
        self._idle = idle_seconds * MICROS_PER_SECOND

    def run(self, events_df: DataFrame, trigger: Pace = AVAILABLE_NOW) -> None:
        ordering_spec = OrderingSpec(lane="stage", limit=_min_feed_watermark)
        self.consume_in_order(
            events_df,
            ordering_spec,
            lambda chunk: self.step(chunk, trigger.skip_late),
            trigger,
        )

    def step(self, chunk: OrderedChunk, skip_late: bool = False) -> None:
        events_df = chunk.rows
        batch_id = chunk.number
        buffered_df = chunk.ahead or chunk.rows.limit(0)
        prev_clocks = self._clocks.get(batch_id - 1) or {
            "evicted_at": INITIAL_POSITION,
            "now": INITIAL_POSITION,
        }
        arrival_expr = "unix_micros(arrived_at)"
        min_arrival, max_arrival = events_df.selectExpr(
            f"min({arrival_expr})", f"max({arrival_expr})"
        ).first()
        min_buffered_arrival, max_buffered_arrival = buffered_df.selectExpr(
            f"min({arrival_expr})", f"max({arrival_expr})"
        ).first()
        if min_arrival is not None and min_arrival < prev_clocks["evicted_at"]:
            self._refuse_continuations(events_df, batch_id, skip_late)
        now_micros = max(
            _drop_nulls(prev_clocks["now"], max_arrival, max_buffered_arrival)
        )
        # Do not evict an episode that a lagging feed or a buffered event could still extend.
        eviction_watermark = min(
            _drop_nulls(
                max(_drop_nulls(prev_clocks["evicted_at"], max_arrival)),
                min_buffered_arrival,
            )
        )
        self._clocks.put(
            batch_id,
            {
                "evicted_at": max(eviction_watermark, prev_clocks["evicted_at"]),
                "now": now_micros,
            },
        )

        is_expired = f"is_followed OR unix_micros(last_event_at) < {eviction_watermark - self._idle}"
        with cached(
            self._episodes(events_df, self.open.read(before=batch_id))
        ) as episodes_df:
            _, open_df = run_concurrently(
                self.spark,
                lambda: self.expired.append(episodes_df.filter(is_expired), batch_id),
                lambda: self.open.replace(
                    episodes_df.filter(f"NOT ({is_expired})"), batch_id
                ),
            )
        provisional_df = (
            self._episodes(buffered_df, open_df) if chunk.ahead else open_df
        )
        expired_expr = (
            f"unix_micros(last_event_at) < {now_micros - self._idle} AS expired"
        )
        self.outlook.replace(provisional_df.selectExpr("*", expired_expr), batch_id)

    def _refuse_continuations(
        self, events_df: DataFrame, batch_id: int, skip_late: bool
    ) -> None:
        """Fail if an out-of-order arrival time puts a trade's next event in an episode that was already written.

        With ``skip_late``, the event is instead recorded under ``reopened`` and starts a new episode.
        """
        expired_df = self.expired.read_numbers(
            [
                expired_batch_id
                for expired_batch_id in self.expired.numbers()
                if expired_batch_id < batch_id
            ]
        )
        episodes_df = expired_df.selectExpr("*", "true AS is_written").union(
            self.open.read(batch_id).selectExpr("*", "false")
        )
        latest_episodes_df = aggregate(
            bloom_prefilter(episodes_df, events_df.select("trade_id")),
            ["trade_id"],
            last="max(struct(last_seq, first_seq, last_event_at, is_written))",
        )
        first_events_df = aggregate(
            events_df, ["trade_id"], first="min(struct(seq, stage_no, arrived_at))"
        ).join(latest_episodes_df, "trade_id")
        is_within_timeout = f"unix_micros(first.arrived_at) - unix_micros(last.last_event_at) <= {self._idle}"
        late_df = first_events_df.filter(
            f"last.is_written AND {is_within_timeout}"
        ).select("trade_id", "first.*")
        handle_late_rows(
            late_df,
            ["trade_id", "seq"],
            f"{self.folder}/reopened" if skip_late else None,
            batch_id,
        )

    def _episodes(self, events_df: DataFrame, open_df: DataFrame) -> DataFrame:
        """Sessionize events on top of the open episodes, flagging all but each trade's latest as ``is_followed``."""
        single_event_episodes_df = events_df.selectExpr(
            "*",
            "seq AS first_seq",
            "seq AS last_seq",
            "1L AS event_count",
            "arrived_at AS last_event_at",
        )
        changes_df = build_state_changes(single_event_episodes_df, open_df)
        window = SkewAwareWindow(changes_df, ["trade_id"], ARRIVAL_ORDER)
        lagged_df = window.scan(changes_df, preceding_at=lag_value("last_event_at"))
        is_new_episode = (
            f"unix_micros(last_event_at) - unix_micros(preceding_at) > {self._idle}"
        )
        episodes_df = aggregate(
            window.scan(lagged_df, episode_no=running_count(is_new_episode)),
            ["trade_id", "episode_no"],
            first_seq="min(first_seq)",
            last_seq="max(last_seq)",
            event_count="sum(event_count)",
            last_event_at="max_by(last_event_at, struct(seq, stage_no))",
            has_approved_order="bool_or(has_approved_order)",
            has_execution="bool_or(has_execution)",
            settlement_status="max_by(settlement.status, if(settlement IS NULL, NULL, seq))",
            custody_status="max_by(custody.status, if(custody IS NULL, NULL, seq))",
        )
        is_followed = (
            "episode_no < max(episode_no) OVER (PARTITION BY trade_id) AS is_followed"
        )
        return with_status(episodes_df).selectExpr(*_EPISODE_SCHEMA, is_followed)

    def episodes(self) -> DataFrame:
        """Return all episodes so far, each with an ``expired`` flag."""
        return (
            self.expired.read()
            .selectExpr("*", "true AS expired")
            .union(self.outlook.read())
        )
