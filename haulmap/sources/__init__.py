"""Readers and writers: Parquet tables, site layers, text exports, rasters and databases."""
