"""Readers and writers: landed tables, CSV files, stored pages, rosters and messages."""
