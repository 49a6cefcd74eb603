"""Schemas, table readers, CSV extracts and the versioned table store."""
