"""Readers and writers: typed landing tables, raw JSON files and lines, zone tables."""
