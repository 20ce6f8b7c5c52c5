"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadtime.sources.tables import create_small_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "anchor",
    "block",
    "cell",
    "chunk",
    "count",
    "end",
    "gaps",
    "ids",
    "in_target",
    "kept",
    "kind",
    "length",
    "original",
    "pool",
    "row",
    "score",
    "shard",
    "size",
    "spans",
    "start",
    "tail",
    "template",
    "words",
)

SYLLABLES = ("ta", "ne", "ri", "so", "lum", "ber", "ing", "the")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 !!! ...",
    "naïve café ΟΔΟΣ 中文 \U0001f600\U0001f600 e\N{COMBINING ACUTE ACCENT} İx",
    "wide\N{NO-BREAK SPACE} \N{IDEOGRAPHIC SPACE}  spaces\x85 \N{LINE SEPARATOR}\n\n and\x00nul\x1c \x1f it's  ",
    "<|endoftext|> spelled out<|startoftext|>",
    "a" * 3000,
    "again and " * 40,
]


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate lines of random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition ``(doc_id, text, ...)`` DataFrame, adding ``COLLIDING_COLUMNS`` to catch name collisions."""
    df = create_small_dataframe(
        spark,
        rows,
        "doc_id long, text string" + (f", {extra_schema}" if extra_schema else ""),
    )
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("extra"))).repartition(3)


def sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in sample_rows(data_dir)]


def write_corpus(
    data_dir: Path, rows: Sequence[tuple], benchmark: Sequence[str | None] = ()
) -> str:
    """Write the ``(doc_id, text)`` rows and benchmark texts as Parquet tables and return the directory path."""
    texts = pa.array([text for _, text in rows], pa.string())
    document_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": texts,
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for _, text in rows], pa.int64()),
    }
    pq.write_table(pa.table(document_columns), data_dir / "documents.parquet")
    benchmark_columns = {
        "item_id": pa.array(range(len(benchmark)), pa.int64()),
        "text": pa.array(benchmark, pa.string()),
    }
    pq.write_table(pa.table(benchmark_columns), data_dir / "benchmark.parquet")
    return str(data_dir)
