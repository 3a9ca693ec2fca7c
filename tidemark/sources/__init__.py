"""Sources and sinks: Parquet tables, topics (Kafka or folders), JDBC."""
