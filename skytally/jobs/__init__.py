"""Batch jobs that write output, each exposed as a function that a scheduler can call."""
