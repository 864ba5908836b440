"""Readers and writers for input files, tables, models, metric records and reports."""
