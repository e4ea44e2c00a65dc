"""Whole jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``), reads what it needs with fixed schemas and
returns the result as a lazy DataFrame.
"""
