"""Readers that load tables, folders and zip archives into DataFrames."""
