"""Readers and writers: Parquet tables and layers, CSV sheets, ZIP archives and the serving database."""
