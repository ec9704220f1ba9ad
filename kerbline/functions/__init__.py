"""Column expressions for text, local timestamps, log file names, distances and vehicle classes."""
