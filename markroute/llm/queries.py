"""Corpus operators exposed as ``(spark, data_dir)`` queries, with equivalent reference SQL where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.llm.documents import text_or_empty, extract_words
from markroute.llm.exact_duplicates import find_exact_duplicates
from markroute.llm.licences import fit_licence_model, scan_licences
from markroute.llm.minhash import SimilarityConfig
from markroute.llm.near_duplicates import near_duplicates
from markroute.llm.packing import pack_pieces, tokenize_into_pieces
from markroute.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
    quality_score,
)
from markroute.llm.quality_rules import fit_likelihood_ratio, evaluate_quality
from markroute.llm.sentence_pieces import encode_documents
from markroute.llm.sharding import write_shards
from markroute.llm.substrings import remove_repeated_passages
from markroute.llm.warc import read_warc, write_warc
from markroute.operators.joins import join_many_to_one
from markroute.storage import new_scratch_path

_WORDS_CTE = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents)"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label rows of documents that are marked as high quality and not flagged as toxic."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicates(
        read_corpus_table(spark, data_dir),
        SimilarityConfig(shingle_words=4, threshold=0.8),
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""{_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))])
        FROM worded WHERE len(words) > 0) AS _(doc_id, shingle)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)),
reached AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the likelihood-ratio filter."""
    docs = read_corpus_table(spark, data_dir)
    evaluated = evaluate_quality(
        docs, fit_likelihood_ratio(docs, read_trusted_ids(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def words_left_by_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word passages repeated in the corpus, and return word counts and a hash of each remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir), window=35)
    return cleaned.select(
        "doc_id", "n_removed", extract_words(text_or_empty()).alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


REMAINING_WORDS_SQL = f"""{_WORDS_CTE},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
covered AS (SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)"""


def documents_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 32 MiB of text, and list each stored document with its shard."""
    output_dir = new_scratch_path(spark, "shards")
    manifest = write_shards(read_corpus_table(spark, data_dir), output_dir)
    stored_docs = spark.read.schema(
        "doc_id bigint, text string, shard_id bigint"
    ).parquet(f"{output_dir}/shards")
    sizes = stored_docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "shard_id",
    )
    return join_many_to_one(sizes, manifest.shards, ["shard_id"]).select(
        "doc_id", "n_bytes", *manifest.shards.columns
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH spaced AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM spaced WINDOW copies AS (PARTITION BY text)"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality. Labels for 20% of the ids are held out for evaluation."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    statistics = compute_document_statistics(read_corpus_table(spark, data_dir))
    model = fit_quality_model(
        statistics, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = statistics.select(
        "doc_id", is_held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded = encode_documents(read_corpus_table(spark, data_dir), verify=True)
    return encoded.select(
        "doc_id",
        "n_chunks",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "round_trip",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir), capacity=1024, end_id=2
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document, along with the matching paragraphs."""
    docs = read_corpus_table(spark, data_dir)
    return scan_licences(docs, fit_licence_model(docs)).select(
        "doc_id", "licence", "licences", "findings"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return the record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )
