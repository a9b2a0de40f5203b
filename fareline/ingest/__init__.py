"""Jobs that ingest source files into the raw layer and source tables."""
