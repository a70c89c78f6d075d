"""End-to-end jobs: each reads a folder of tables, derives its parameters from the data where
the caller gives none, and returns the query's DataFrame."""
