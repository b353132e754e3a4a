"""Jobs that ingest raw CSV text and feeds into typed tables, and export tables to CSV."""
