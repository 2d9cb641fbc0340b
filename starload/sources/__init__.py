"""Readers for raw exports: Parquet tables, CSV lines and files, spreadsheet workbooks."""
