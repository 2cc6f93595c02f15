"""Readers and writers: source tables, CSV and usage files, JSON lists, databases and stored outputs."""
