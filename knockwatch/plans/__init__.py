"""Batch jobs: each reads its input paths, writes its outputs and returns a report."""
