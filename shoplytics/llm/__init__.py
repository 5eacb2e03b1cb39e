"""Operators that turn raw text into training data: identify, clean, de-duplicate, encode and score.

Every module takes DataFrames and returns DataFrames.  The functions that take
``(spark, tables_dir)`` run a module's operator over a stored table and return
one row per input row.
"""
