"""Structured Streaming jobs: accept new snapshots, collect late truth, keep trailing reports current."""
