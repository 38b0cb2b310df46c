"""Output sinks: Parquet tables with atomic commits, CSV exports and database tables."""
