"""Output sinks: Parquet tables with exactly-once batch writes, and message topics."""
