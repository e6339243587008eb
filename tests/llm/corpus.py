"""Synthetic documents and helpers for creating and collecting test DataFrames."""

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.runtime.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up insults keep real offensive language out of the tests.
TOXIC_WORDS = ("grobnik", "snarfwit", "dullard9")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "one",
    "Ünï çödé 漢字 😀 K ſ",
    "nul\0byte",
    "x" * 70_000,
]

_WORD_RNG = random.Random(0)
WORDS = [
    "".join(_WORD_RNG.choices(string.ascii_lowercase, k=2 + n % 11)) for n in range(400)
]


def prose(seed: int, n_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def junk(seed: int, n_words: int = 60) -> str:
    """Generate low-quality text: symbol-heavy, all caps or repetitive."""
    words = prose(seed, n_words).split()
    variants = (
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:3] * 20)),
    )
    return variants[seed % 3]


def rude(seed: int, n_words: int = 60) -> str:
    words = prose(seed, n_words).split()
    words[seed % n_words] = TOXIC_WORDS[seed % len(TOXIC_WORDS)]
    return " ".join(words)


def mutate_words(text: str, *positions: int) -> str:
    words = text.split()
    return " ".join(
        f"{word}{n}" if n in positions else word for n, word in enumerate(words)
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    langs: Sequence[str | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    nulls = [None] * len(texts)
    lengths = [text and len(text) or 0 for text in texts]
    columns = (
        range(len(texts)) if ids is None else ids,
        texts,
        langs or nulls,
        sources or nulls,
        lengths,
    )
    return create_local_df(spark, zip(*columns, strict=True), DOCUMENT_SCHEMA).coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and with names that operators use internally."""
    internal_names = (
        "row",
        "_salt",
        "key",
        "n",
        "digest",
        "label",
        "node",
        "weight",
        "a.b",
    )
    return df.withColumns({name: lit("mine") for name in (*internal_names, *names)})


def rows_of(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by ``key`` with nulls first."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key])
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
