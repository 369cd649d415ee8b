"""Structured Streaming jobs: continuous encounter ingest and clickstream counting."""
