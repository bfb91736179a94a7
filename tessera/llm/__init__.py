"""Operators that prepare text corpora for language-model training.

Each module holds one operator: functions from DataFrames to DataFrames with
their own general outputs, and a ``run_<name>(spark, folder)`` function that
applies the operator to a folder of ``<table>.parquet`` tables.
"""
