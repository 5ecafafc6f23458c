"""Prebuilt batch jobs composed from the operators.

Each job is a function `(spark, source, settings) -> DataFrame` that first opens and validates the
raw tables it needs. `source` is their directory, or a `Tables` of DataFrames loaded elsewhere. Jobs
that write data also take an `output_dir`.
"""
