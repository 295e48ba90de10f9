"""Batch jobs. Each composes operators into a plan and writes its outputs to a single directory."""
