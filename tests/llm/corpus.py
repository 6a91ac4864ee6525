"""Synthetic test documents and the edge-case rows that every operator must handle."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]


def words(seed: int, count: int) -> list[str]:
    """Generate random synthetic words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, num_sentences: int, length: int = 8) -> str:
    """Generate ``num_sentences`` sentences of ``length`` synthetic words each."""
    tokens = words(seed, num_sentences * length)
    offsets = range(0, len(tokens), length)
    return " ".join(
        f"{' '.join(tokens[i : i + length]).capitalize()}." for i in offsets
    )


LONG_TEXT = generate_text(0, 6000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "... !!! 123"),
    (5, "Één 𝔴oord\x00 ▁ 字 İ"),
    (6, LONG_TEXT),
    (7, "x" * 300_000),
    *[(8, generate_text(1, 5))] * 2,
    (8, generate_text(2, 5)),
    (None, generate_text(3, 5)),
    (None, None),
]

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "_key",
    "_rank",
    "_result",
    "_cut",
    "_leaks",
    "salt",
    "serial",
    "value",
]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame of ``doc_id`` and ``text``. IDs default to the row index."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )


def create_edge_case_documents(spark: SparkSession, *extra_columns: str) -> DataFrame:
    """Build the edge-case DataFrame with extra columns that must pass through unless replaced."""
    extra_exprs = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "a.b", *extra_columns], F.lit("own")
    )
    return documents(spark, EDGE_CASE_ROWS).withColumns(extra_exprs)


def assert_extra_columns_preserved(rows) -> None:
    """Assert that collected rows have exactly the edge-case IDs and unchanged extra columns."""
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row[name] for row in rows for name in [*CONFLICTING_COLUMNS, "a.b"]} == {
        "own"
    }


def collect_by_doc_id(rows, column: str) -> dict:
    """Collect a column into a dict keyed by ``doc_id``."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return {row.doc_id: row[column] for row in rows}
