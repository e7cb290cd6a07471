"""Table schemas, readers and writers, and raw API feed parsing."""
