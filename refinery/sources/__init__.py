"""Readers and writers: delivered tables, CSV folders, archives, landing, Parquet and catalog."""
