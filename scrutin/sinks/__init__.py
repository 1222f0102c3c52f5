"""Writers: keyed serving tables, changelog records and file snapshots."""
