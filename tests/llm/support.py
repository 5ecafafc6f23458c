"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from brandledger.llm.batches import arrow_schema
from brandledger.llm.definitions import load_sql_definition
from tests.support import read_table, get_sample_data_dir

SYLLABLES = "ka lo mi ren tos u vé an ße ri do pa".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "  Leading and trailing  blanks   ",
    "Ünïcödé İ ẞ 中文 🙂🙂 no\xa0break wide\x00nul\x1cend\x85",
    "line\r\nbreaks\n\nof all\rkinds\n",
    "<s> </s> <unk> <0x41> a▁b ▁ <|endoftext|> it's é ́",
    "x" * 3000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words, two sentences per line."""
    rng, parts = random.Random(seed), []
    for n in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        separator = ".\n" if n % 20 == 19 else ". " if n % 10 == 9 else " "
        parts.append((word.capitalize() if n % 10 == 0 else word) + separator)
    return "".join(parts).strip()


def make_edge_case_rows(
    long_words: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Build `(doc_id, text)` rows that cover edge cases.

    Includes unusual texts, a text larger than a sub-batch, a duplicate row, a duplicate id and
    null ids.
    """
    duplicates = [(50, prose(50)), (50, prose(50)), (51, prose(51)), (51, prose(52))]
    unusual_id_rows = [(None, prose(53)), (None, None), (-7, prose(54))]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (49, prose(49, long_words)),
        *duplicates,
        *unusual_id_rows,
    ]


def table(spark: SparkSession, rows: Iterable[tuple], ddl_schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the rows."""
    schema = arrow_schema(ddl_schema)
    data = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(data, ddl_schema).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame, adding `extra_columns` to test name collisions."""
    return with_extra_columns(
        table(spark, rows, "doc_id bigint, text string"), *extra_columns
    )


def with_extra_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add map-typed columns that an operator must not confuse with its internal columns."""
    return rows.withColumns(dict.fromkeys(names, create_map(lit("extra"), lit(1))))


def load_sample_table(name: str, scale: str = "sf0.01") -> pa.Table:
    """Load a table from the sample corpus."""
    return read_table(get_sample_data_dir(scale), name)


def run_sql_definition(name: str, **tables: pa.Table) -> pa.Table:
    """Run the named SQL definition in DuckDB."""
    with duckdb.connect() as connection:
        for view_name, arrow_table in tables.items():
            connection.register(view_name, arrow_table)
        return connection.sql(load_sql_definition(name)).to_arrow_table()
