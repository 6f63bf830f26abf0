"""Readers and writers for landed tables, files, API pages and seeds."""
