"""Batch jobs. Each takes a market and an output directory, and is safe to rerun if interrupted."""
