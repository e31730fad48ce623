"""Whole jobs and reports built from the operators.

Every job takes a SparkSession and the folder holding the log tables and
returns a DataFrame with flat, named columns.
"""
