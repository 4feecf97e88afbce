"""Helpers for building small corpora. All texts, including the edge cases, are synthetic test data."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne ru sa ti vo ze bé qu ün".split()
VOCABULARY = [
    a + b + c for a in ["", *SYLLABLES] for b in ["", *SYLLABLES] for c in SYLLABLES
]

# Names that collide with the operators' internal columns, plus two that require quoting.
CLASHING_NAMES = "bucket count copy end first length n_words others range row score size text_hash _salt a.b `q`".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text. Different seeds share no long word sequences."""
    return " ".join(Random(seed).choices(VOCABULARY, k=n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  spaces   around\tand\n\nbetween  ",
    "no break space \x1c\x85 nul\x00byte",
    "ÉCOLE école İ K 字字 🙂 é ΣΑΣ",
    "it's <|endoftext|>  <|endoftext|>'s # | <b> 100%",
    "echo " * 300,
    "x" * 20_000,
    generate_text(-7, 30_000),
]


def make_corpus(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a documents DataFrame, adding columns with colliding names and one row with a null id."""
    ids, texts = zip(*rows, (None, generate_text(-8, 80)))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = (lit("extra").alias(name) for name in CLASHING_NAMES)
    return spark.createDataFrame(table).repartition(partitions).select("*", *extra_cols)


def empty_corpus(spark: SparkSession) -> DataFrame:
    return make_corpus(spark, []).limit(0)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a labels DataFrame, adding one row with a null id and one with a null label."""
    ids, values = zip(*rows, (None, 1), (0, None))
    return spark.createDataFrame(pa.table({"doc_id": ids, "label": values}))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))
