"""Readers and writers: declared-schema tables, report cells, pages, files."""
