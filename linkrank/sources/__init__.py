"""Readers and writers: Parquet tables of lines, text folders, ranking text."""
