"""Readers of raw log tables and text files, and the table sinks."""
