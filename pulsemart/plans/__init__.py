"""Batch jobs: each reads its inputs, applies operators and writes the results."""
