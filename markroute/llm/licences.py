"""Licence notice detection using a trained paragraph classifier. Training and inference run in the JVM.

A multinomial logistic regression over sparse word unigrams and bigrams predicts each paragraph's licence family,
or unknown. Positive examples are templates augmented with word dropout and context words from the corpus. Corpus
paragraphs serve as examples of the unknown class. A prediction is confirmed only if the paragraph also matches a
template of the predicted family.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.llm.documents import row_key, settle, text_or_empty
from markroute.llm.expressions import (
    collection_literal,
    index_range,
    let,
    with_struct_fields,
)
from markroute.llm.licence_templates import HARD_NEGATIVES, TEMPLATES

UNKNOWN = "unknown"
MIN_TEMPLATE_MATCH = 0.7

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_EXAMPLES_PER_CLASS = 300
_WORD_DROPOUT_PERCENT = 8
_MAX_CONTEXT_WORDS = 20
# N-grams found in more than this fraction of background paragraphs are too common to be useful features.
_COMMON_NGRAM_FRACTION = 0.02
_HOLDOUT_MODULUS = 5
_TRAINING_PARTITIONS = 4
# Search grid for calibration.
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_LOGIT_SHIFTS = (-2.0, -1.0, 0.0, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """A linear classifier over ``classes`` (index 0 is the unknown class), with each family's template bigrams."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]

    def logits(self, ngrams: Column) -> Column:
        weights = collection_literal(self.weights, "map<string, array<double>>")
        features = F.array_distinct(
            F.filter(ngrams, lambda ngram: ngram.isin(list(self.weights)))
        )
        intercepts = collection_literal(self.intercepts, "array<double>")
        return F.aggregate(
            features,
            intercepts,
            lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    def rescaled(self, temperature: float, unknown_shift: float) -> LicenceModel:
        intercepts = [value / temperature for value in self.intercepts]
        intercepts[0] += unknown_shift
        weights = {
            ngram: [value / temperature for value in row]
            for ngram, row in self.weights.items()
        }
        return replace(self, intercepts=intercepts, weights=weights)


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    background_paragraphs: int = 4000,
) -> LicenceModel:
    """Train a classifier on the templates and up to ``background_paragraphs`` paragraphs sampled from ``docs``.

    A fifth of the examples is held out to calibrate the temperature and the unknown class's logit shift. Sampling
    is hash-based, so the examples are deterministic for a given corpus. The corpus may be empty.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *templates]
    seed_records = [
        {"label": label, "text": text, "copies": -(-_EXAMPLES_PER_CLASS // len(texts))}
        # The empty example trains the model to predict unknown when no features match, even without background data.
        for label, texts in [
            (0, [""]),
            *enumerate([HARD_NEGATIVES, *templates.values()]),
        ]
        for text in texts
    ]
    seed_df = spark.range(1).select(
        F.inline(
            collection_literal(
                seed_records, "array<struct<label: int, text: string, copies: int>>"
            )
        )
    )
    seed_df = seed_df.withColumn("tokens", _tokenize(F.col("text")))
    template_bigrams = {name: [] for name in classes}
    seed_ngrams = set()
    for label, tokens, bigrams in seed_df.select(
        "label", "tokens", _bigrams(F.col("tokens"))
    ).collect():
        template_bigrams[classes[label]].append(sorted(set(bigrams)))
        seed_ngrams.update(tokens, bigrams)
    del template_bigrams[UNKNOWN]

    background = _sample_background(
        docs,
        background_paragraphs,
        [bigrams for family in template_bigrams.values() for bigrams in family],
    )
    vocabulary = sorted(seed_ngrams - _find_common_ngrams(background, seed_ngrams))
    examples = _build_training_examples(seed_df, background)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    lr = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = lr.fit(vectorizer.transform(examples.filter("NOT held_out")))
    weights = dict(
        zip(
            vocabulary,
            lr_model.coefficientMatrix.toArray().T.round(4).tolist(),
            strict=True,
        )
    )
    model = LicenceModel(
        classes,
        lr_model.interceptVector.toArray().round(4).tolist(),
        weights,
        template_bigrams,
    )
    return _calibrate(model, examples.filter("held_out"))


def scan_licences(
    docs: DataFrame, model: LicenceModel, paragraph_break: str = "\n"
) -> DataFrame:
    """Classify each paragraph of each document and add these columns, overwriting any with the same name:

    - ``findings``: one entry per paragraph not classified as unknown, with its ``paragraph`` index, ``family``,
      calibrated ``probability``, ``template_match`` (fraction of a template's bigrams found) and ``confirmed`` flag;
    - ``licences``: the confirmed families, sorted;
    - ``licence``: the most probable confirmed family, or ``unknown``. Ties go to the name that sorts last.

    ``paragraph_break`` is a regular expression. Results depend only on each row's full text, so IDs may be null
    and repeated rows get identical results. Null or empty text produces no findings.
    """
    classes = collection_literal(model.classes, "array<string>")
    templates = collection_literal(model.templates, "map<string, array<array<string>>>")

    def classify_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
        def build_finding(ngrams: Column, logits: Column) -> Column:
            max_logit = F.array_max(logits)
            family = classes[F.array_position(logits, max_logit) - 1]
            finding = let(
                _template_match_score(ngrams, templates[family]),
                lambda match_score: F.struct(
                    paragraph_index.alias("paragraph"),
                    family.alias("family"),
                    F.round(F.exp(max_logit - _log_sum_exp(logits)), 4).alias(
                        "probability"
                    ),
                    match_score.alias("template_match"),
                    (match_score >= MIN_TEMPLATE_MATCH).alias("confirmed"),
                ),
            )
            return F.when(logits[0] < max_logit, finding)

        return let(
            _ngrams(_tokenize(paragraph)),
            lambda ngrams: let(
                model.logits(ngrams), lambda logits: build_finding(ngrams, logits)
            ),
        )

    def summarize_findings(findings: Column) -> Column:
        confirmed = F.filter(findings, lambda finding: finding["confirmed"])
        scored_families = F.transform(
            confirmed,
            lambda finding: F.struct(
                finding["probability"], finding["family"].alias("name")
            ),
        )
        return F.struct(
            F.coalesce(F.array_max(scored_families)["name"], F.lit(UNKNOWN)).alias(
                "licence"
            ),
            F.array_sort(F.array_distinct(confirmed["family"])).alias("licences"),
            findings.alias("findings"),
        )

    paragraph_findings = F.transform(
        F.split(text_or_empty(), paragraph_break), classify_paragraph
    )
    return with_struct_fields(
        docs,
        let(
            F.filter(paragraph_findings, lambda finding: finding.isNotNull()),
            summarize_findings,
        ),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        F.lit(_TOKEN_PATTERN),
        0,
    )


def _bigrams(tokens: Column) -> Column:
    return F.transform(
        index_range(F.size(tokens) - 1),
        lambda i: F.concat_ws(" ", tokens[i], tokens[i + 1]),
    )


def _ngrams(tokens: Column) -> Column:
    return let(tokens, lambda unigrams: F.concat(unigrams, _bigrams(unigrams)))


def _template_match_score(ngrams: Column, templates: Column) -> Column:
    scores = F.transform(
        templates,
        lambda bigrams: F.try_divide(
            F.size(F.array_intersect(ngrams, bigrams)), F.size(bigrams)
        ),
    )
    return F.coalesce(F.array_max(scores), F.lit(0.0))


def _log_sum_exp(logits: Column) -> Column:
    def shifted_log_sum_exp(max_logit: Column) -> Column:
        return max_logit + F.log(
            F.aggregate(
                logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
            )
        )

    return let(F.array_max(logits), shifted_log_sum_exp)


def _sample_background(
    docs: DataFrame, max_paragraphs: int, templates: list[list[str]]
) -> DataFrame:
    """Return the ``tokens`` of one paragraph per sampled document, excluding paragraphs that match a licence template."""
    sample_hash = F.xxhash64(row_key())
    paragraph = let(
        F.split(text_or_empty(), "\n"),
        lambda lines: lines[F.pmod(F.hash(sample_hash), F.size(lines))],
    )
    # Downsample first; otherwise every task would send its top rows to the single task that applies the limit.
    downsampled = docs.filter(
        F.pmod(sample_hash, F.lit(max(1, docs.count() // (2 * max_paragraphs)))) == 0
    )
    sample = (
        downsampled.select(sample_hash.alias("draw"), paragraph.alias("paragraph"))
        .distinct()
        .orderBy("draw")
        .limit(max_paragraphs)
    )
    materialized = settle(sample.repartition(_TRAINING_PARTITIONS), "licence-sample")
    paragraphs = materialized.select(
        "draw", _tokenize(F.col("paragraph")).alias("tokens")
    )
    template_bigrams = collection_literal(
        sorted({bigram for bigrams in templates for bigram in bigrams}), "array<string>"
    )
    shared_bigrams = F.array_intersect(template_bigrams, let(F.col("tokens"), _bigrams))
    match_score = let(
        shared_bigrams,
        lambda bigrams: _template_match_score(
            bigrams, collection_literal(templates, "array<array<string>>")
        ),
    )
    return settle(
        paragraphs.filter(match_score < MIN_TEMPLATE_MATCH), "licence-background"
    )


def _find_common_ngrams(background: DataFrame, candidates: set[str]) -> set[str]:
    ngrams = background.select(
        F.explode(F.array_distinct(_ngrams(F.col("tokens")))).alias("ngram")
    )
    counts = (
        ngrams.filter(F.col("ngram").isin(sorted(candidates))).groupBy("ngram").count()
    )
    return {
        row.ngram
        for row in counts.filter(
            F.col("count") > max(10, _COMMON_NGRAM_FRACTION * background.count())
        ).collect()
    }


def _build_training_examples(seed_df: DataFrame, background: DataFrame) -> DataFrame:
    """Build labelled ``ngrams`` from unmodified background paragraphs and seeds augmented with dropout and context."""
    context_rows = (
        background.orderBy("draw")
        .select(F.slice("tokens", 1, _MAX_CONTEXT_WORDS))
        .take(_EXAMPLES_PER_CLASS)
    )
    contexts = collection_literal(
        [[], *(row[0] for row in context_rows)], "array<array<string>>"
    )
    sample_hash = F.col("draw")
    retained_tokens = F.filter(
        "tokens",
        lambda _, i: F.pmod(F.xxhash64(sample_hash, i), F.lit(100))
        >= _WORD_DROPOUT_PERCENT,
    )
    # Half of the sampled indices are out of bounds, so those examples get no context words.
    context = F.coalesce(
        F.get(contexts, F.pmod(sample_hash, 2 * F.size(contexts)).cast("int")),
        F.array(),
    )
    augmented = (
        seed_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumn("draw", F.xxhash64("text", "copy"))
        .select("label", "draw", F.concat(retained_tokens, context).alias("tokens"))
    )
    labelled = augmented.unionByName(background.withColumn("label", F.lit(0)))
    is_holdout = F.pmod(F.hash(sample_hash), F.lit(_HOLDOUT_MODULUS)) == 0
    examples = labelled.select(
        "label", _ngrams(F.col("tokens")).alias("ngrams"), is_holdout.alias("held_out")
    )
    return settle(examples.repartition(_TRAINING_PARTITIONS), "licence-examples")


def _calibrate(model: LicenceModel, holdout_df: DataFrame) -> LicenceModel:
    """Rescale the model with the temperature and unknown-class logit shift that minimize holdout log loss."""
    trials = (
        with_struct_fields(
            holdout_df, F.struct(model.logits(F.col("ngrams")).alias("logits"))
        )
        .withColumn(
            "temperature", F.explode(collection_literal(_TEMPERATURES, "array<double>"))
        )
        .withColumn(
            "shift",
            F.explode(collection_literal(_UNKNOWN_LOGIT_SHIFTS, "array<double>")),
        )
    )
    adjusted_logits = F.expr(
        "transform(logits, (logit, at) -> logit / temperature + if(at = 0, shift, 0))"
    )
    loss = let(
        adjusted_logits, lambda logits: _log_sum_exp(logits) - logits[F.col("label")]
    )
    losses = (
        trials.groupBy("temperature", "shift").agg(F.avg(loss).alias("loss")).collect()
    )
    best_params = min(sorted(losses), key=lambda row: row.loss)
    return model.rescaled(best_params.temperature, best_params.shift)
