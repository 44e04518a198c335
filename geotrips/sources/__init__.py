"""Readers and writers: Parquet/Delta layers, CSV trip samples, message topics and JDBC."""
