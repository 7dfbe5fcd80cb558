"""Small corpora. Every text here is made up for the tests."""

from __future__ import annotations

import os
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_dataframe

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "variant",
    "site",
    "part",
    "start",
    "home",
    "words",
    "lines",
    "n_rows",
    "salt",
    "a.b",
]

Document = tuple[int | None, str | None]


def get_smallest_sample_dir() -> str:
    """Return the directory of the smallest sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def words(rng: Random, count: int) -> list[str]:
    """Generate random words, some non-ASCII, from a vocabulary large enough that phrases do not repeat by chance."""
    syllables = [
        "ba",
        "ko",
        "ri",
        "sun",
        "té",
        "vo",
        "mü",
        "lan",
        "pe",
        "zo",
        "ha",
        "nit",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, count: int) -> str:
    """Generate a string of `count` random words separated by spaces."""
    return " ".join(words(rng, count))


def replace_random_words(rng: Random, text: str, n_edits: int = 1) -> str:
    """Replace up to `n_edits` randomly chosen words with random tokens."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples, adding `CONFLICTING_COLUMNS`."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    schema = DOCUMENT_SCHEMA | dict.fromkeys(CONFLICTING_COLUMNS, "string")
    return make_dataframe(
        spark, schema, (dict(zip(DOCUMENT_SCHEMA, row)) | extra_columns for row in rows)
    ).repartition(3, "text")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
