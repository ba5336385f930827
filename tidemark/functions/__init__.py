"""Column expressions: decoding, parsing, tokenizing and time formatting.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
Spark's built-in functions, so they stay inside whole-stage code generation and
work unchanged on batch and streaming DataFrames.
"""
