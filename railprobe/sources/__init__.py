"""Readers and writers: parquet tables, CSV lines, workbooks, LIBSVM, CSV and point files."""
