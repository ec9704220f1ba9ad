"""Sinks for named files, CSV reports, catalog tables and incrementally updated tables."""
