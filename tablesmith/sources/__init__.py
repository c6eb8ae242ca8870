"""Data sources and sinks: Parquet tables, XML documents, folders and JDBC."""
