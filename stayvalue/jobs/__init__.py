"""Batch jobs. Each takes its inputs and an output directory, writes its tables there and is safe to rerun."""
