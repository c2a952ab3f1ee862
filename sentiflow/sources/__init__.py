"""Readers for the inputs of the sentiment workload."""
