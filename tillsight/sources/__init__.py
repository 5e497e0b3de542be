"""Data I/O: table schemas, the catalog, CSV exports and stored tables."""
