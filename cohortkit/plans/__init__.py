"""End-to-end jobs over a folder of raw tables.

Every job takes ``(spark, tables_dir)``, reads the raw tables it needs from
``<tables_dir>/<name>.parquet``, writes the tables its step owns under a fresh
folder of the checkpoint root, and returns the resulting DataFrame.
"""
