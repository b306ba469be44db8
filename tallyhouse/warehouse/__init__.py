"""The insert-only warehouse: table definitions, loading and data integrity."""
