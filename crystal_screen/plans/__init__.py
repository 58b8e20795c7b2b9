"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables."""
