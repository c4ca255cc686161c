"""Builders for small test corpora. All words, texts and ids are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.operators.frames import create_small_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    """Order_ repeats rest text_key fingerprint root part dealt key count matches
    score place order range tie a.b""".split()
)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    return create_small_df(spark, DataType.fromDDL(schema), list(rows)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return make_dataframe(spark, "doc_id long, text string", rows).select(
        "*", *extra_columns
    )


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Append the extra column values that :func:`documents` adds to each row."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def words(seed: object, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def generate_text(seed: object, count: int, sentence_words: int = 10) -> str:
    """Generate ``count`` random words, grouped into capitalised sentences."""
    tokens = words(seed, count)
    sentences = (
        tokens[i : i + sentence_words] for i in range(0, count, sentence_words)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "X"),
    (5, "Ünï\0çödé 😀 İß\x1c\x85\xa0 漢字。 <|endoftext|>"),
    (6, generate_text("twice", 60)),
    (6, generate_text("twice", 60)),
    (6, generate_text("namesake", 30)),
    (None, generate_text("nameless", 30)),
    (None, None),
    (-(2**63), generate_text("very long", 40_000)),
]
