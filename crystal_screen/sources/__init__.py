"""Readers and writers: Parquet tables, directory trees, CIF, extended XYZ and CSV."""
