"""Readers and writers: landed tables, delimited files, JSON pages, table sinks."""
