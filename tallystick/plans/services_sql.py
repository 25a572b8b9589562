"""DuckDB SQL equivalents of the jobs in ``services``, except those whose strict JSON parsing SQL cannot express."""

TOPIC_FANOUT = "SELECT seq, topic, msg_key, msg_value, arrived_at FROM topic_messages"
