"""Readers: Parquet tables, landed message logs and HTTP/file transports."""
