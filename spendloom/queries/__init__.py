"""Predefined queries over a directory of input tables.

Each query takes a SparkSession, the input directory and optional `Settings`, and returns a
DataFrame. Queries that persist tables write them under `Settings.output_dir`. The `sql` directory
contains plain SQL reference implementations that the tests compare the results against.
"""
