"""Helpers for building synthetic test documents, including edge cases."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key keys row words lines kept count value node group size spans masked mentions held_out "
    "score ids fingerprint slot block offset lane range removed number dotted.name"
).split()
_RARE_CHARACTERS = (
    "\ufeffÉté 𝒳 İ\xa0no\u2003break\x1c\x85 \x00 漢字 👩\u200d🚀 it's\r\nit's\r\n"
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(
    rng: Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edited(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` of its words replaced at random."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = generate_text(rng, 1)
    return " ".join(tokens)


def numbered(
    texts: Iterable[str | None], lang: str = "en", source: str = "web"
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, blank and huge texts, rare characters, and duplicate rows and IDs."""
    rng = Random(0)
    duplicate_row = (9005, generate_text(rng, 70), "en", "web")
    return [
        (9000, None, "en", "web"),
        (9001, "", "en", "web"),
        (9002, " \t\n\x0b\x0c\r ", "en", "web"),
        (9003, generate_text(rng, 60), None, None),
        (None, generate_text(rng, 60), "en", "web"),
        (None, generate_text(rng, 60), "en", "web"),
        (None, None, None, None),
        duplicate_row,
        duplicate_row,
        (9006, generate_text(rng, 55), "en", "web"),
        (9006, "same id, other text", "en", "web"),
        (9007, _RARE_CHARACTERS, "fr", ""),
        (-9008, generate_text(rng, 25_000), "en", "web"),
        (2**40, "ab" * 15_000, "en", "web"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], add_conflicts: bool = True
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows.

    Adds `n_chars` and, by default, the columns in `CONFLICTING_COLUMNS`.
    """
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    docs = spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS if add_conflicts)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_columns_untouched(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert result.first()[-len(CONFLICTING_COLUMNS) :] == tuple(CONFLICTING_COLUMNS)
