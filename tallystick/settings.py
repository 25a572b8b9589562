"""Session settings for tuning partitioning and parallelism. None of them affects job results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        configured_value = int(spark.conf.get(self.name, str(self.default)))
        if configured_value < 1:
            raise ValueError(f"{self.name} must be positive, not {configured_value}")
        return configured_value


# Approximate minimum rows per slice. A skewed key is split only if each slice reaches this size.
MIN_SLICE_ROWS = Setting("spark.tallystick.minSliceRows", 16_384)

# A hash chain that gains more entries than this in one append is not hashed in a single task.
LONG_CHAIN_ROWS = Setting("spark.tallystick.longChainRows", 100_000)

# Long chains are split into blocks. These set the entries per block and the blocks processed per Spark job.
CHAIN_BLOCK_ROWS = Setting("spark.tallystick.chainBlockRows", 1_000)
CHAIN_SEGMENT_BLOCKS = Setting("spark.tallystick.chainLegBlocks", 1_000)

# Broadcast threshold: a table is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = Setting("spark.tallystick.broadcastBytes", 8 << 20)
