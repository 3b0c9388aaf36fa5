"""Turn raw documents into packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All but
the last preserve their input columns, including any extra ones. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.llm.documents import WORD, settle
from markroute.llm.exact_duplicates import drop_exact_duplicates
from markroute.llm.near_duplicates import drop_near_duplicates
from markroute.llm.packing import pack_pieces, tokenize_into_pieces
from markroute.llm.quality_rules import drop_low_quality, fit_likelihood_ratio
from markroute.llm.queries import read_corpus_table, read_trusted_ids
from markroute.llm.substrings import remove_repeated_passages
from markroute.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or dissimilar to the trusted documents."""
    return drop_low_quality(
        docs, fit_likelihood_ratio(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and repeated rows, keeping one row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by five-word shingle similarity (threshold 0.8), keeping each cluster's smallest-id row."""
    return drop_near_duplicates(docs)


def remove_shared_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 50-word spans, recompute ``n_chars``, and drop documents left empty by the removal."""
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    filtered_df = cleaned_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD)
    )
    return filtered_df.select(
        *(
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1024-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_shared_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    args = parser.parse_args()
    run_pipeline(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
