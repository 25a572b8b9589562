"""Order validation, a hash-chained ledger and trade reconciliation on Apache Spark."""

__version__ = "0.1.0"
