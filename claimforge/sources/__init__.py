"""Readers: tables (Parquet or JDBC), uploaded files, id lists, delimited loads."""
