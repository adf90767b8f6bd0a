"""Readers and writers for archive tables, raw input files, models, reports and output tables."""
