"""Writers: versioned keyed Parquet state, write-once batch folders, JDBC upserts, key-value delivery."""
