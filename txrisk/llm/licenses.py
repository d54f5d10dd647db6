"""Detect licence notices with a trained paragraph classifier, using only DataFrame operations.

Each paragraph is represented as a sparse set of word unigrams and bigrams. A multinomial logistic
regression classifies it as a licence family or *unknown*, and the unknown probability is then
calibrated on held-out examples. A prediction is confirmed if the paragraph also contains most of
the n-grams of one of that family's templates.

No labelled data is required. Family examples are generated from templates with random word dropout,
and unknown examples come from hard negatives and paragraphs sampled from the corpus.
"""

import itertools
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.planning import constant_array, evaluate_once
from txrisk.llm.columns import text_or_empty
from txrisk.llm.license_notices import STOP_WORDS, HARD_NEGATIVES, NOTICES
from txrisk.llm.shuffles import materialize

UNKNOWN = "unknown"
MIN_CONTAINMENT = 0.6
MAX_BACKGROUND_PARAGRAPHS = 1_000
VARIANTS_PER_TEMPLATE = 40
WORD_DROPOUT_RATE = 0.12

# Matches a blank line or a newline at the end of a sentence. Other newlines are just line wrapping.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier and its templates. Model size depends on the templates, not the corpus.

    Each n-gram's ``weights`` and the ``intercepts`` have one entry for unknown, then one per family.
    ``calibration`` holds the Platt scaling slope and offset for the log-odds of unknown.
    """

    templates: Mapping[str, Sequence[str]]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    calibration: tuple[float, float] = (1.0, 0.0)

    def find_notices(
        self, docs: DataFrame, min_containment: float = MIN_CONTAINMENT
    ) -> DataFrame:
        """Find paragraphs whose probability of belonging to any licence family exceeds 0.5.

        Returns ``doc_id``, the zero-based ``paragraph`` index, the most likely ``family``, its
        ``probability``, the ``containment`` of its closest template, and a ``confirmed`` flag set
        when that reaches ``min_containment``. Notices from duplicate rows are deduplicated.
        """
        paragraphs = _with_ngrams(_split_paragraphs(docs), self.weights)
        # Skip paragraphs with no in-vocabulary n-grams: they fall back to the prior, i.e. unknown.
        candidates = paragraphs.filter(F.size("grams") > 0).distinct()
        slope, offset = self.calibration
        known_prob = 1 / (1 + F.exp(slope * F.col("unknown_odds") + offset))
        families = constant_array(self.templates, "string")
        notices = (
            self._classify(candidates)
            .filter(known_prob > 0.5)
            .select(
                "doc_id",
                "paragraph",
                families[F.col("best")].alias("family"),
                (known_prob * F.col("best_share")).alias("probability"),
                _max_containment(_template_ngrams(self.templates)[F.col("best")]).alias(
                    "containment"
                ),
            )
        )
        return notices.withColumn("confirmed", F.col("containment") >= min_containment)

    def scan(
        self, docs: DataFrame, min_containment: float = MIN_CONTAINMENT
    ) -> DataFrame:
        """Aggregate confirmed notices into one row per ``doc_id``, including the null id.

        Returns the distinct ``families``, the count ``n_notices``, and the ``family`` and
        ``probability`` of the most probable notice. Documents with no confirmed notices, including
        null and empty texts, get the family ``unknown`` and a null probability.
        """
        notices = self.find_notices(docs, min_containment).filter("confirmed")
        doc_ids = docs.select("doc_id").distinct()
        top_notice = F.max(F.struct("probability", "family"))
        grouped = notices.unionByName(doc_ids, allowMissingColumns=True).groupBy(
            "doc_id"
        )
        return grouped.agg(
            F.coalesce(top_notice["family"], F.lit(UNKNOWN)).alias("family"),
            top_notice["probability"].alias("probability"),
            F.sort_array(F.collect_set("family")).alias("families"),
            F.count("family").alias("n_notices"),
        )

    def _classify(self, df: DataFrame) -> DataFrame:
        """Score distinct rows by ``grams``, adding ``best``, ``best_share`` and ``unknown_odds``."""
        weight_rows = (
            {"gram": ngram, "weights": weights}
            for ngram, weights in self.weights.items()
        )
        weights = _create_literal_df(
            df.sparkSession, weight_rows, "gram string, weights array<double>"
        )
        logits = (
            F.coalesce(F.sum(F.col("weights")[class_index]), F.lit(0.0)) + intercept
            for class_index, intercept in enumerate(self.intercepts)
        )
        unknown_logit, *family_logits = logits
        return (
            df.withColumn("gram", F.explode_outer("grams"))
            .join(F.broadcast(weights), "gram", "left")
            .groupBy(*df.columns)
            .agg(
                unknown_logit.alias("unknown"), F.array(*family_logits).alias("logits")
            )
            .withColumn("top", F.array_max("logits"))
            .withColumn(
                "mass", F.expr("aggregate(logits, 0D, (sum, x) -> sum + exp(x - top))")
            )
            .selectExpr(
                *df.columns,
                "int(array_position(logits, top)) - 1 AS best",
                "1 / mass AS best_share",
                "unknown - top - ln(mass) AS unknown_odds",
            )
        )


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_background: int = MAX_BACKGROUND_PARAGRAPHS,
    seed: int = 0,
) -> LicenseModel:
    """Fit the classifier, using up to ``max_background`` paragraphs of ``docs`` as unknown examples.

    Three quarters of the examples are used for training, and the rest to calibrate the unknown class.
    """
    all_templates = itertools.chain(*templates.values())
    vocabulary = sorted(
        {ngram for template in all_templates for ngram in _extract_ngrams(template)}
    )
    class_texts = [hard_negatives, *templates.values()]
    augmented = _with_ngrams(
        _generate_augmented_examples(docs.sparkSession, class_texts, seed), vocabulary
    )
    background = _with_ngrams(
        _sample_background_paragraphs(docs, max_background, seed), vocabulary
    )
    containment = _max_containment(F.flatten(_template_ngrams(templates)))
    # Filter label noise: dropout may remove the key words, and a corpus paragraph may be a notice.
    is_valid_label = F.when(F.col("label") > 0, containment >= 0.5).otherwise(True)
    examples = augmented.filter(is_valid_label).unionByName(
        background.filter(containment < 0.5)
    )
    # The dataset is small and bounded. One sorted partition makes the fit reproducible on any cluster.
    examples = (
        materialize(examples, "license-examples")
        .coalesce(1)
        .sortWithinPartitions("example")
    )
    is_holdout = F.pmod("example", F.lit(4)) == 0

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(maxIter=60, regParam=1e-4, standardization=False)
    model = estimator.setFamily("multinomial").fit(
        vectorizer.transform(examples.filter(~is_holdout))
    )
    coefficients = model.coefficientMatrix.toArray().T.round(4).tolist()
    weights = dict(zip(vocabulary, coefficients))
    intercepts = model.interceptVector.toArray().tolist()

    holdout_scores = LicenseModel(templates, weights, intercepts)._classify(
        examples.filter(is_holdout)
    )
    calibration_examples = holdout_scores.select(
        (F.col("label") == 0).cast("int").alias("label"),
        array_to_vector(F.array("unknown_odds")).alias("features"),
    )
    platt_model = estimator.setFamily("binomial").fit(calibration_examples)
    calibration = float(platt_model.coefficients[0]), platt_model.intercept
    return LicenseModel(templates, weights, intercepts, calibration)


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split(text_or_empty(), PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph", "text"
    )
    return docs.select("doc_id", paragraphs)


def _with_ngrams(df: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Replace ``text`` with ``grams``, its distinct in-vocabulary unigrams and bigrams."""
    vocabulary_sql = ", ".join(f"'{ngram}'" for ngram in vocabulary)
    bigrams_sql = (
        "zip_with(words, slice(words, 2, size(words)), (one, two) -> one || ' ' || two)"
    )
    ngrams_sql = f"array_distinct(filter(concat(words, {bigrams_sql}), gram -> gram IN ({vocabulary_sql})))"
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    featurized = df.withColumn("words", evaluate_once(words)).withColumn(
        "grams", evaluate_once(F.expr(ngrams_sql))
    )
    return featurized.drop("text", "words")


def _extract_ngrams(template: str) -> list[str]:
    words = re.findall(r"[^\W_]+", template.lower())
    ngrams = itertools.chain(zip(words), itertools.pairwise(words))
    return sorted(
        {" ".join(ngram) for ngram in ngrams if not STOP_WORDS.issuperset(ngram)}
    )


def _template_ngrams(templates: Mapping[str, Sequence[str]]) -> Column:
    """Return a constant array of n-grams, nested by family and then by template."""
    ngrams = [list(map(_extract_ngrams, family)) for family in templates.values()]
    return constant_array(ngrams, "array<array<string>>")


def _max_containment(templates: Column) -> Column:
    """Return the largest fraction of any template's n-grams that appears in ``grams``."""

    def compute_containment(template: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(template, "grams")), F.size(template)
        )

    return F.array_max(F.transform(templates, compute_containment))


def _generate_augmented_examples(
    spark: SparkSession, class_texts: Sequence[Sequence[str]], seed: int
) -> DataFrame:
    """Generate ``(example, label, text)`` variants of each class's sentences using word dropout."""
    sentences = (
        {"label": label, "text": text}
        for label, texts in enumerate(class_texts)
        for text in texts
    )
    copies = _create_literal_df(spark, sentences, "label int, text string").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(VARIANTS_PER_TEMPLATE)))
    )
    example_id = F.xxhash64("text", "copy", F.lit(seed))
    retained_words = F.filter(
        F.split("text", " "),
        lambda _, index: F.xxhash64(example_id, index) / 2.0**64 + 0.5
        >= WORD_DROPOUT_RATE,
    )
    return copies.select(
        example_id.alias("example"),
        "label",
        F.array_join(retained_words, " ").alias("text"),
    )


def _sample_background_paragraphs(docs: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` paragraphs by seeded hash, as ``(example, label, text)`` rows."""
    sampled_ids = (
        docs.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(limit)
    )
    paragraphs = _split_paragraphs(
        docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    )
    candidates = paragraphs.select(
        F.xxhash64("text", F.lit(seed)).alias("example"), "text"
    ).distinct()
    return candidates.orderBy("example").limit(limit).withColumn("label", F.lit(0))


def _create_literal_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        F.inline(constant_array(rows, f"struct<{schema}>"))
    )
