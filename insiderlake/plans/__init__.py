"""Whole jobs over a folder of landed tables, each taking (spark, tables_dir)."""
