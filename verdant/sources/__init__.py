"""Table readers with declared schemas, file sinks and persistent tables."""
