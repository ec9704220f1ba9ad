"""Batch jobs that take DataFrames and an output location, then write and return their results."""
