"""Warehouse models (bronze, silver, gold), reports, quality suites and builds."""
