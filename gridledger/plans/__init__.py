"""Batch jobs. Each job composes operators, writes named datasets to an output directory and returns its result."""
