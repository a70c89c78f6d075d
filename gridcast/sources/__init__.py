"""Readers and writers: table folders, file listings, CSV exports and the observation cache."""
