"""Readers of the raw tables, their declared schemas, lookup tables and the versioned table store."""
