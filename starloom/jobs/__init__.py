"""Runnable jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input Parquet
tables (``car_sales``, ``load_marks``, the stored dimensions and the CSV feed),
runs one step or report of the load and returns its result as a DataFrame.
Jobs that write keep their state in a fresh folder under the cluster's
checkpoint directory, with their own catalog schemas.
"""
