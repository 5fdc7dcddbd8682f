"""Declared schemas, table readers and writers for the raw sources and marts."""
