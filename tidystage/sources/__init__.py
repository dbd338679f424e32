"""Readers: Parquet tables with declared schemas, CSV, landed JSON payloads, workbooks, dBASE."""
