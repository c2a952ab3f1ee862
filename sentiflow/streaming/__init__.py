"""Incremental featurizing and scoring with Structured Streaming."""
