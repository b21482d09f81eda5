"""Preparing text for language-model training: filters, near duplicates, mixing, packing and search on Spark.

Each module holds one operator that takes and returns DataFrames. ``jobs``
applies them to a folder of tables.
"""
