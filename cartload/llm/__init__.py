"""Operators for preparing text corpora: cleaning, deduplication, filtering, tokenising and sharding.

Each module holds one operator as plain functions over DataFrames, and the
query that runs it over a folder of Parquet tables.
"""
