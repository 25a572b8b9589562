"""Data sources and sinks: Parquet tables, message logs, Kafka and JDBC."""
