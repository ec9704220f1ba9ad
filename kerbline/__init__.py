"""Kerbline: city-bus telemetry on Spark, from uploaded logs to cleaned driving records and reports."""

__version__ = "0.1.0"
