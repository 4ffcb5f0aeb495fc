"""Scans, sinks, catalog tables and table fingerprints."""
