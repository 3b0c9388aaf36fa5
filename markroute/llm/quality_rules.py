"""Filter documents by heuristic rules and by similarity to a trusted set. Runs entirely in the JVM.

The similarity filter compares two multinomials over hashed unigrams and bigrams, one fitted to the trusted documents
and one to the whole corpus (Xie et al., 2023). A fixed threshold replaces the paper's random sampling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.llm.documents import WORD, text_or_empty, extract_words
from markroute.llm.expressions import (
    collection_literal,
    index_range,
    let,
    with_struct_fields,
)
from markroute.operators.joins import join_many_to_one

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Prose scores about 0 and pure markup about -1. This threshold also drops texts that are half markup.
MIN_LOG_RATIO = -0.25

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Runs of ASCII punctuation are separate tokens, so markup is recognised regardless of the adjacent word.
_NON_WORD_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_TOKEN_PATTERN = rf"[^{_NON_WORD_CHARS}]+|\p{{Punct}}+"
# Weights are quantized to integer multiples of this many nats, so sums do not depend on summation order.
_LOG_RATIO_UNIT = 1e-4


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratio of trusted text to the whole corpus for each n-gram hash bucket."""

    weights: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams in nats, or 0 if it has none."""
        weights = collection_literal(self.weights, "array<bigint>")

        def add_weights(acc: Column, pair: Column) -> Column:
            unigram, bigram = _ngram_buckets(pair, len(self.weights))
            return acc + weights[unigram] + weights[bigram]

        def mean_log_ratio(tokens: Column) -> Column:
            total = F.aggregate(
                _pair_with_next_token(tokens), F.lit(0).cast("bigint"), add_weights
            )
            return (
                total
                * _LOG_RATIO_UNIT
                / F.greatest(2 * F.size(tokens).cast("bigint"), F.lit(1))
            )

        return let(_tokenize(text), mean_log_ratio)


def fit_likelihood_ratio(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = 2**14, smoothing: float = 4.0
) -> LikelihoodRatio:
    """Fit the model in one pass from the n-gram counts of all documents and of those with a ``doc_id`` in ``trusted``.

    Corpus counts are scaled to the trusted total, then ``smoothing`` is added to both counts in each bucket.
    Low-count buckets therefore get a weight near 0, and all weights are 0 if there is no trusted text.
    """
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    flagged_docs = join_many_to_one(
        docs.select("doc_id", "text"), trusted_ids, ["doc_id"]
    )
    # Generator expressions support codegen, unlike higher-order function lambdas.
    ngrams = (
        flagged_docs.select("trusted", _tokenize(text_or_empty()).alias("tokens"))
        .select(
            "trusted", F.explode(_pair_with_next_token(F.col("tokens"))).alias("pair")
        )
        .select(
            "trusted",
            F.stack(F.lit(2), *_ngram_buckets(F.col("pair"), n_buckets)).alias(
                "bucket"
            ),
        )
    )
    counts = (
        ngrams.groupBy("bucket")
        .agg(F.count("trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )

    scale = sum(row.target for row in counts) / max(1, sum(row.raw for row in counts))
    weights = [0] * n_buckets
    for bucket, n_trusted, n_corpus in counts:
        weights[bucket] = round(
            math.log((n_trusted + smoothing) / (n_corpus * scale + smoothing))
            / _LOG_RATIO_UNIT
        )
    return LikelihoodRatio(tuple(weights))


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the following quality columns, replacing any existing columns with the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``log_ratio``: the model's score;
    - ``base_failed``: the text has fewer than 50 words, or more than half of them are repeated;
    - ``kept``: the base rules pass and the score is at least ``min_log_ratio``.

    A null or empty text gets zero for every metric and fails. Each row is evaluated independently on its full
    text, so ids may be null and duplicate rows get identical results.
    """
    return with_struct_fields(docs, _evaluate_rules(model, min_log_ratio))


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    return docs.filter(_evaluate_rules(model, min_log_ratio)["kept"])


def _evaluate_rules(model: LikelihoodRatio, min_log_ratio: float) -> Column:
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_cols = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return F.struct(*count_cols, model.score(text).alias("log_ratio"))

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics["log_ratio"] >= min_log_ratio)
        )

    return let(let(extract_words(text), compute_metrics), apply_thresholds)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _pair_with_next_token(tokens: Column) -> Column:
    """Pair each ``token`` with the ``next`` one, which is null for the last token."""
    return F.arrays_zip(
        tokens.alias("token"), F.slice(tokens, 2, F.size(tokens)).alias("next")
    )


def _ngram_buckets(pair: Column, n_buckets: int) -> list[Column]:
    """Return the hash buckets of the unigram and the bigram that start at a token."""
    hashes = (F.hash(pair["token"]), F.xxhash64(pair["token"], pair["next"]))
    return [F.pmod(hashed, F.lit(n_buckets)).cast("int") for hashed in hashes]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Each trigram is packed into one integer key, with its hash in the high bits and its position in the low bits,
    so sorting the keys makes duplicates adjacent.
    """

    def trigram_at(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def count_repeats(position_mask: Column) -> Column:
        def sort_key(position: Column) -> Column:
            return (
                F.xxhash64(*trigram_at(position))
                .bitwiseAND(F.bitwise_not(position_mask))
                .bitwiseOR(position)
            )

        def find_repeated_positions(keys: Column) -> Column:
            def get_match_positions(i: Column) -> Column:
                left = keys[i].bitwiseAND(position_mask)
                right = keys[i + 1].bitwiseAND(position_mask)
                positions = F.array(
                    *(start + offset for start in (left, right) for offset in range(3))
                )
                return F.when(
                    F.array(*trigram_at(left)) == F.array(*trigram_at(right)), positions
                ).otherwise(F.array())

            def has_same_hash(i: Column) -> Column:
                return keys[i].bitwiseOR(position_mask) == keys[i + 1].bitwiseOR(
                    position_mask
                )

            return F.flatten(
                F.transform(
                    F.filter(index_range(F.size(keys) - 1), has_same_hash),
                    get_match_positions,
                )
            )

        return F.size(
            F.array_distinct(
                let(
                    F.sort_array(F.transform(index_range(F.size(words) - 2), sort_key)),
                    find_repeated_positions,
                )
            )
        )

    return let(
        F.pow(2, F.ceil(F.log2(F.size(words) + 1))).cast("bigint") - 1, count_repeats
    )
