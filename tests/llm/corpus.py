"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Document = tuple[int | None, str | None]

# Names of the operators' output and intermediate columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row_key ROW_KEY_ _salt fields kept n_words n_removed removed_spans shard_id slot options digest content "
    "node ids length licence findings statistics rest a.b"
).split()

_SYLLABLES = "an be cho dü el fa gi ho in jé ka lo mu ne or pa qui ro sa tu".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build documents covering null/blank/short/long text, null/negative/duplicate ids, duplicate rows and special characters."""
    shared_text = generate_text(1, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "word"),
        (5, "WORD"),
        (6, "  two\n\nwords "),
        (7, " two words "),
        (8, shared_text),
        (9, shared_text.replace(" ", " \n")),
        (10, f"{generate_text(2, 60)}\n{shared_text}\n{generate_text(3, 60)}"),
        (11, generate_text(4, 70)),
        (11, generate_text(4, 70)),
        (12, generate_text(5, 90)),
        (12, apply_random_edits(generate_text(5, 90), 0, 1)),
        (None, generate_text(6, 55)),
        (None, shared_text),
        (None, None),
        (-(2**63), "no break\x1cnor\x85here 漢字 😀 \x00 İ É"),
        (2**63 - 1, "x" * 70_000),
        (13, "again " * 300),
        (14, generate_text(7, 60_000)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
