"""Batch jobs and reports, organized by domain.

Each module implements its logic as functions on DataFrames and tables, and provides
``(spark, data_dir)`` entry points that run them on the tables exported to a directory.
"""
