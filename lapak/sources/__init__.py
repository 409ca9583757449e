"""Readers and writers: Parquet tables, spreadsheet exports and the JSON cost catalog."""
