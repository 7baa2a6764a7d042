"""Market opportunity analytics on Spark: county x industry growth scored against small-business lending."""
