"""Small test corpora. All texts are synthetic, including the low-quality and toxic samples."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "count",
    "spans",
    "kept",
    "size",
    "length",
    "offset",
    "start",
    "piece",
    "key",
    "bucket",
    "component",
    "node",
    "copies",
    "shard",
    "slot",
    "rank",
    "item_ids",
    "item",
    "edits",
    "n_tokens",
    "n_words",
    "counts",
    "_place",
    "a.b",
]
_SYLLABLES = "ka lo mi ne ru sa te vo zu é ñi schä on al".split()
_SHORT_WORDS = "the of and a in to".split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate ``num_words`` synthetic words, grouped into ten-word sentences."""
    word_list = words(num_words, seed)
    return " ".join(
        f"{' '.join(word_list[start : start + 10]).capitalize()}."
        for start in range(0, num_words, 10)
    )


def generate_edge_case_texts() -> dict[int, str | None]:
    """Generate null, blank, short, duplicate, repetitive, non-ASCII and very long texts, keyed by edge-case IDs."""
    passage = generate_prose(120, 1)
    return {
        -(2**63): passage,
        -5: None,
        0: "",
        1: " \t\r\n\x0b\x0c ",
        2: "One",
        3: "one",
        4: "two Words ",
        5: passage,
        6: f"{generate_prose(40, 2)}\n\n{passage}\t{generate_prose(30, 3)}  ",
        7: "漢字 \N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT} no\xa0break \x00 ΟΔΟΣ it's <|endoftext|> x  y",
        8: "la " * 700,
        9: "x" * 3000,
        10: generate_prose(200_000, 4),
        11: None,
        2**63 - 1: f"{passage} {generate_prose(3, 5)}",
    }


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple],
    num_partitions: int = 3,
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_dataframe(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions, "doc_id"
    )


def create_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create documents plus a duplicate row, a duplicate ID with null text, a null ID and conflicting column names."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return with_conflicting_columns(
        documents(spark, [*texts.items(), (doc_id, text), (doc_id, None), (None, text)])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )
