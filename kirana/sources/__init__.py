"""Readers and writers: Parquet tables, CSV, JDBC, month-laid-out facts and catalog tables."""
