"""Jobs that detect breaks between trade stages that the reconciliation status does not capture."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators import matching
from tallystick.schemas import CUSTODY_FEED, EXECUTION_FEED, ORDER, SETTLEMENT_FEED
from tallystick.sources.inputs import read_feeds, read_feed_tables


def execution_match(
    spark: SparkSession, data_dir: str, tolerance_cents: int = matching.TOLERANCE_CENTS
) -> DataFrame:
    """Match each execution to its order, and report slippage and asset or quantity mismatches."""
    return matching.match_executions(
        *read_feed_tables(spark, data_dir, EXECUTION_FEED, ORDER), tolerance_cents
    )


def lifecycle_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned events, which have no matching event in the preceding stage."""
    return matching.find_lineage_breaks(read_feeds(spark, data_dir))


def custody_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settlements eligible for custody, and flag those that have a matching custody event."""
    return matching.build_custody_worklist(
        *read_feed_tables(spark, data_dir, SETTLEMENT_FEED, CUSTODY_FEED)
    )


def custody_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each custody event back to its settlement, execution, order and customer."""
    return matching.trace_custody(read_feeds(spark, data_dir))


def fill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered and executed quantity per trade and asset to find underfills and overfills."""
    return matching.reconcile_fills(
        *read_feed_tables(spark, data_dir, ORDER, EXECUTION_FEED)
    )


def trade_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trade ids shared by distinct orders, which reconciliation treats as a single trade."""
    return matching.find_trade_id_collisions(*read_feed_tables(spark, data_dir, ORDER))


def settlement_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed settlement recovered, with its failure count and time to recovery."""
    return matching.summarize_settlement_retries(
        *read_feed_tables(spark, data_dir, SETTLEMENT_FEED)
    )


def unsettled_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the notional value of unsettled executions per customer and asset."""
    return matching.compute_unsettled_exposure(
        *read_feed_tables(spark, data_dir, ORDER, EXECUTION_FEED, SETTLEMENT_FEED)
    )


def linked_trade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of trades linked by shared ids, so each can be handled as one case."""
    return matching.find_linked_trade_groups(
        *read_feed_tables(
            spark, data_dir, EXECUTION_FEED, SETTLEMENT_FEED, CUSTODY_FEED
        )
    )
