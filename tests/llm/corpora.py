"""Small test corpora. All texts are synthetic, including the corrupted ones."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.scratch import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# The operators' intermediate and output column names, with case variations, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row key KEY2 line lines place site cuts count copy rate salt salts fraction rank total range lot found group "
    "fingerprint first size host declared votes weighed identity Score kept n_words n_removed overlaps secrets "
    "personal_data language shard slot component_id a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "\n\nline\n\nline\n",
    "no\xa0break and\x1cother\x85spaces",
    "\0 nul\0 \0\0 bytes",
    "İstanbul ǅ ß ẞ \N{GRINNING FACE} 漢字 é",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate ``n_words`` lowercase words, sampled uniformly from a vocabulary of ``vocab_size`` words."""
    digits_to_letters = str.maketrans("0123456789", "aeioukmnst")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples of (doc_id, text), optionally followed by lang and source."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return docs_df.select(
        "*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("nested")
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering unusual and very long texts, a duplicate row, a duplicate ID, and nulls in every column."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 150_000)]
    rows = [(1000 + i, text, "en", f"s{i % 2}") for i, text in enumerate(texts)]
    duplicate_row = (2000, generate_text(rng, 40), "en", "s0")
    rows += [
        duplicate_row,
        duplicate_row,
        (2001, generate_text(rng, 30), None, None),
        (2001, generate_text(rng, 30), "en", None),
    ]
    return [*rows, (None, generate_text(rng, 30), None, "s1"), (None, None, None, None)]


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
