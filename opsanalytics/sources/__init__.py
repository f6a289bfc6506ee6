"""Scans and sinks: Parquet tables, CSV and JSON extracts, workbooks, JDBC."""
