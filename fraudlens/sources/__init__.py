"""Table schemas, loading, landing-file parsing and writing."""
