"""Schemas, table readers, stage files and the lending warehouse."""
