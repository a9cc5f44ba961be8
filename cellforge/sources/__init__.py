"""Readers and writers: Parquet tables, catalog tables, JSON lines, LIBSVM, raw app logs."""
