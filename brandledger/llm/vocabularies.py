"""Helpers for locating and reading tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return f"{directory}/{filename}"


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a local file or Spark-readable URL into the driver. Tasks receive only its contents."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()
