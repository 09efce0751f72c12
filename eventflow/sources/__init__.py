"""Sources: Parquet tables, JDBC, text lines, delimited text, literal collections, sequences."""
