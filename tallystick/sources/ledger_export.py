"""Export the ledger as JSON Lines so that an external auditor can read and verify it without Spark."""

from pyspark.sql import DataFrame

from tallystick.operators.running import SkewAwareWindow, running_count
from tallystick.sources.tables import save_version

EXPORT_COLUMNS = (
    "ledger_id",
    "chain_id",
    "event_id",
    "payload",
    "previous_hash",
    "event_hash",
)


def export_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger as a new version under ``path`` and read it back.

    Files are range-partitioned and sorted by ID, so reading them in filename order yields the full ledger in order.
    ``line_no`` is contiguous, which lets the auditor check for missing files.
    """
    window = SkewAwareWindow(ledger, [], ["ledger_id", "chain_id"])
    numbered_df = window.scan(window.in_ranges(ledger), line_no=running_count())
    export_df = numbered_df.selectExpr("line_no", *EXPORT_COLUMNS).sortWithinPartitions(
        "line_no"
    )
    return save_version(export_df, path, file_format="json")
