"""Readers and writers: declared-schema table scans, files and databases."""
