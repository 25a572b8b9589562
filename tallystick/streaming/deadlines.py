"""Detect executions that have no matching settlement by their deadline."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.functions.times import DAY, MICROS_PER_SECOND
from tallystick.operators.keyed import union_all
from tallystick.operators.matching import EXECUTION_KEY
from tallystick.operators.running import running_last, with_running_measures
from tallystick.runtime import cached, run_concurrently
from tallystick.sources.tables import AppendTable, KeyedTable, VersionedTable
from tallystick.streaming.ordering import INITIAL_POSITION, OrderingSpec, OrderedChunk
from tallystick.streaming.runner import AVAILABLE_NOW, StreamingJob, Pace

_EVENT_SCHEMA = {
    "seq": "bigint",
    "trade_id": "string",
    "execution_id": "string",
    "arrived_at": "timestamp",
    "is_execution": "boolean",
    "status": "string",
}
_OUTCOME_SCHEMA = {
    "seq": "bigint",
    "trade_id": "string",
    "execution_id": "string",
    "deadline": "timestamp",
    "outcome": "string",
    "settlement_seq": "bigint",
    "settlement_status": "string",
}
_ARRIVAL_ORDER = OrderingSpec(
    "unix_micros(arrived_at)", lane="if(is_execution, 'executions', 'settlements')"
)


class SettlementDeadlineMonitor(StreamingJob):
    """Matches each execution to the first settlement that arrives within ``window_seconds`` of it.

    An execution is overdue once either feed's watermark passes its deadline, but it stays in state until the
    settlement watermark does. If the settlement feed lags and later delivers a match, the outcome is corrected
    and the alert is retracted. A stream-stream join is avoided because it would emit every pair for a
    heavily duplicated id.
    """

    name = "deadline-watch"

    def __init__(self, spark: SparkSession, output_dir: str, window_seconds: int = DAY):
        super().__init__(spark, output_dir)
        self.closed = AppendTable(
            spark, f"{output_dir}/closed_executions", _OUTCOME_SCHEMA
        )
        self.alerts = KeyedTable(
            spark, f"{output_dir}/overdue_alerts", _OUTCOME_SCHEMA, ["seq"]
        )
        self.recent = VersionedTable(
            spark, f"{output_dir}/recent_events", {**_EVENT_SCHEMA, **_OUTCOME_SCHEMA}
        )
        self._allowed = window_seconds * MICROS_PER_SECOND

    def run(
        self,
        executions: DataFrame,
        settlements: DataFrame,
        trigger: Pace = AVAILABLE_NOW,
    ) -> None:
        execution_events = executions.selectExpr("*", "true AS is_execution")
        settlement_events = settlements.selectExpr("*", "false AS is_execution")
        self.consume_in_order(
            union_all([execution_events, settlement_events]).selectExpr(*_EVENT_SCHEMA),
            _ARRIVAL_ORDER,
            self.step,
            trigger,
        )

    def step(self, chunk: OrderedChunk) -> None:
        batch_id = chunk.number
        window_micros = self._allowed
        execution_watermark, settlement_watermark = (
            chunk.reached.get(feed, INITIAL_POSITION)
            for feed in ("executions", "settlements")
        )
        state_df = self.recent.read(before=batch_id).selectExpr(
            *_EVENT_SCHEMA, "outcome <=> 'OVERDUE' AS alerted"
        )
        events_df = chunk.rows.selectExpr("*", "false AS alerted").union(state_df)
        is_open = f"unix_micros(arrived_at) >= {settlement_watermark - window_micros}"
        # Keep a settlement in state for as long as it could match an open or future execution.
        is_matchable = f"unix_micros(arrived_at) >= {min(execution_watermark, settlement_watermark - window_micros) - window_micros}"
        with cached(
            self._paired(events_df, max(execution_watermark, settlement_watermark))
        ) as outcomes_df:
            overdue_df = outcomes_df.filter("outcome = 'OVERDUE' AND NOT alerted")
            run_concurrently(
                self.spark,
                lambda: self.closed.append(
                    outcomes_df.filter(f"outcome IS NOT NULL AND NOT {is_open}"),
                    batch_id,
                ),
                lambda: self.alerts.upsert(
                    overdue_df,
                    batch_id,
                    removed=outcomes_df.filter("alerted AND outcome = 'ANSWERED'"),
                ),
                lambda: self.recent.replace(
                    outcomes_df.filter(f"if(is_execution, {is_open}, {is_matchable})"),
                    batch_id,
                ),
            )

    def _paired(self, events_df: DataFrame, now_micros: int) -> DataFrame:
        """Add the outcome columns, which are populated only for executions that have both ids.

        Events are scanned in reverse time order, with each execution sorted at the start of its window.
        The last settlement seen at that point is the earliest one at or after the window start.
        """
        sortable_df = events_df.selectExpr(
            "*",
            f"if(is_execution, {self._allowed}L, 0) - unix_micros(arrived_at) AS rewind",
            "~seq AS tie",
        )
        candidate_settlement = running_last(
            "if(is_execution, NULL, struct(seq, status, arrived_at))"
        )
        candidates_df = with_running_measures(
            sortable_df,
            EXECUTION_KEY,
            ["rewind", "is_execution", "tie"],
            answer=candidate_settlement,
        )
        deadline = f"timestamp_micros(unix_micros(arrived_at) + {self._allowed})"
        is_on_time = f"answer.arrived_at <= {deadline}"
        return candidates_df.selectExpr(
            *events_df.columns,
            f"""CASE WHEN is_execution AND trade_id IS NOT NULL AND execution_id IS NOT NULL THEN struct(
                {deadline} AS deadline,
                CASE WHEN {is_on_time} THEN 'ANSWERED' WHEN unix_micros({deadline}) < {now_micros} THEN 'OVERDUE'
                     ELSE 'WAITING' END AS outcome,
                if({is_on_time}, answer.seq, NULL) AS settlement_seq,
                if({is_on_time}, answer.status, NULL) AS settlement_status) END AS watched""",
        ).selectExpr(*events_df.columns, "watched.*")

    def outcomes(self) -> DataFrame:
        """Return every monitored execution with its current outcome."""
        return self.closed.read().union(
            self.recent.read()
            .filter("outcome IS NOT NULL")
            .selectExpr(*_OUTCOME_SCHEMA)
        )
