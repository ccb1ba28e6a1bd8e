"""Batch jobs and reports.

Each module defines functions over DataFrames and stored tables, followed by job entry points,
``job(spark, data_dir)``, which apply them to a directory of input tables.
"""
