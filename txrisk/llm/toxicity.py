"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features are the densities of three lexicons, how often their words occur near a second-person
pronoun, and the rates of capitals, punctuation and obfuscated words. The seed lexicon is supplied.
The other two are learned from the labels, as whole words and prefixes, which lets the classifier
generalize to other languages and their inflections:

- the *broad* lexicon contains every term that occurs almost exclusively in toxic documents;
- the *core* lexicon contains the broad terms that are the strongest term of some toxic document,
  which excludes words that merely co-occur with abuse.

Training features use leave-one-out lexicons, so the trees see densities similar to those of
unseen documents.
"""

import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from txrisk.functions.planning import evaluate_once
from txrisk.llm.columns import pack_columns, text_bytes, unpack_columns
from txrisk.llm.labels import sample_labelled_documents
from txrisk.llm.shuffles import materialize
from txrisk.llm.tasks import BoundedCache, make_row_udf
from txrisk.session import repartition_across_cores

MAX_TRAINING_DOCUMENTS = 6_000
MAX_LEXICON_TERMS = 20_000
MIN_TOXIC_DOCUMENTS = 2
MIN_TOXIC_SHARE = 0.9
STEM_LETTERS = (3, 4, 5, 6, 7, 8)
CONTEXT_WINDOW_WORDS = 4

# Common English terms of abuse.
INSULTS = """
    asshole bastard bitch buffoon creep cretin degenerate dimwit dumb dumbass fool freak fuck
    fucking halfwit idiot idiots imbecile jackass jerk loser losers lowlife moron morons nitwit
    prick scumbag shit stupid twit vermin
""".split()

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u du dich dir dein deine euch tu toi vous tú usted ustedes
""".split()

FEATURES = (
    "given_density",
    "broad_density",
    "core_density",
    "second_person_density",
    "shouted_density",
    "disguised_density",
    "core_hits",
    "aimed_share",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
)

# Per-word bit flags, one for each density feature, in the same order.
_GIVEN, _BROAD, _CORE, _ADDRESS, _SHOUTED, _DISGUISED = _MARKS = (1, 2, 4, 8, 16, 32)
_WORD_END = " "
_EDGE_PUNCTUATION = string.punctuation + "«»“”„‘’¡¿…"
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicons, trees and a calibration model. Holds only a prior if there were too few labels."""

    prior: float
    lexicons: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. All features are zero for an empty text."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.prior))
        features = _feature_column(self.lexicons, F.lit(None).cast("int"))
        features_df = pack_columns(docs, "text").withColumn(
            "features", evaluate_once(features)
        )
        scored = self.calibration.transform(_add_margin_column(features_df, self.trees))
        return unpack_columns(scored, docs.columns, score=F.col("score"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    insults: Iterable[str] = INSULTS,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_LEXICON_TERMS,
    rounds: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to the 0/1 ``column`` of ``labels``, on at most ``max_documents`` documents.

    Three quarters of each class are used for training and the rest for calibration. The lexicons
    keep the ``max_terms`` strongest terms. Texts are deduplicated within each class. If either
    class has fewer than two texts, every score is the fraction of toxic texts.
    """
    sample = sample_labelled_documents(docs, labels, column, max_documents, seed)
    sample = sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    sample = materialize(sample, "toxicity-sample")
    class_counts = Counter(dict(sample.groupBy("label").count().collect()))
    prior = class_counts[1] / max(class_counts.total(), 1)
    if min(class_counts[0], class_counts[1]) < 2:
        return ToxicityModel(prior)

    sample = repartition_across_cores(sample)
    candidates = _find_candidate_toxic_terms(sample, max_terms)
    seed_lexicon = build_seed_lexicon(insults)
    lexicons = {
        label: _build_lexicon(seed_lexicon, candidates, label) for label in (None, 0, 1)
    }
    lexicons = docs.sparkSession.sparkContext.broadcast(lexicons)

    features = _feature_column(lexicons, F.col("label"))
    examples = materialize(
        sample.select("doc_id", "label", features.alias("features")), "features"
    )
    # The features are small enough for one partition, which makes fits reproducible on any cluster.
    row_num = F.row_number().over(
        Window.partitionBy("label").orderBy(F.hash("doc_id"), "doc_id")
    )
    examples = examples.coalesce(1).withColumn("calibrates", row_num % 4 == 2)
    booster = GBTClassifier(
        maxIter=rounds, maxDepth=3, stepSize=0.3, maxBins=128, seed=seed
    )
    train_df = examples.filter("NOT calibrates").withColumn(
        "features", array_to_vector("features")
    )
    trees = booster.fit(train_df)
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score")
    calibration = isotonic.fit(_add_margin_column(examples.filter("calibrates"), trees))
    return ToxicityModel(prior, lexicons, trees, calibration)


def build_seed_lexicon(insults: Iterable[str]) -> dict[str, int]:
    """Map the predefined terms (insults and second-person pronouns) to their bit flags."""
    pronoun_flags = {_whole_word_term(word): _ADDRESS for word in SECOND_PERSON}
    return {
        _whole_word_term(_normalize_word(word)[0]): _GIVEN for word in insults
    } | pronoun_flags


def extract_features(text: bytes, flags_by_word: Mapping[bytes, int]) -> list[float]:
    """Compute the ``FEATURES`` of a text, given each word's flags from ``word_marks``."""
    words = text.split()
    flags = np.frombuffer(bytes(map(flags_by_word.__getitem__, words)), np.uint8)
    counts = {flag: np.count_nonzero(flags & flag) for flag in _MARKS}
    hits = np.flatnonzero(flags & (_GIVEN | _BROAD))
    pronouns = np.flatnonzero(flags & _ADDRESS)
    window_starts = np.searchsorted(pronouns, hits - CONTEXT_WINDOW_WORDS)
    targeted_hits = np.count_nonzero(
        np.searchsorted(pronouns, hits + CONTEXT_WINDOW_WORDS, "right") > window_starts
    )

    def char_rate(characters: str) -> float:
        return (len(text) - len(text.translate(None, characters.encode()))) / max(
            len(text), 1
        )

    densities = [count / max(len(words), 1) for count in counts.values()]
    rates = map(char_rate, (string.ascii_uppercase, string.punctuation, "!?"))
    return [*densities, float(counts[_CORE]), targeted_hits / max(len(hits), 1), *rates]


def word_marks(raw: bytes, lexicon: Mapping[str, int]) -> int:
    """Return a word's bit flags for lexicon membership, all caps and obfuscation.

    A lexicon that contains stems must come from ``with_prefixes``.
    """
    token = raw.decode("utf-8", "ignore")
    word, is_obfuscated = _normalize_word(token)
    flags = _DISGUISED if is_obfuscated else 0
    if token.isupper() and len(word) > 1:
        flags |= _SHOUTED
    flags |= lexicon.get(word + _WORD_END, 0)
    for length in STEM_LETTERS:
        if (prefix_flags := lexicon.get(word[:length])) is None:
            break
        flags |= prefix_flags
    return flags


def with_prefixes(lexicon: Mapping[str, int]) -> dict[str, int]:
    """Add each stem's prefixes with no flags set, so that a lookup can stop at its first miss."""
    stems = [term for term in lexicon if not term.endswith(_WORD_END)]
    return {stem[:length]: 0 for stem in stems for length in STEM_LETTERS} | dict(
        lexicon
    )


def _normalize_word(token: str) -> tuple[str, bool]:
    """Strip edge punctuation, lowercase and deobfuscate. Return ``(word, is_obfuscated)``."""
    word = token.strip(_EDGE_PUNCTUATION).lower()
    if word.isalpha() or not re.search(r"[^\W\d_]", word):
        return word, False
    deobfuscated = word.translate(_DEOBFUSCATION_TABLE)
    return deobfuscated, deobfuscated != word


def _whole_word_term(word: str) -> str:
    """Return the lexicon term that matches a whole word rather than a prefix."""
    return word + _WORD_END


def _extract_terms(word: str) -> list[str]:
    return [
        _whole_word_term(word),
        *[word[:length] for length in STEM_LETTERS if length <= len(word)],
    ]


def _make_term_counter():
    term_cache = BoundedCache(
        lambda raw: _extract_terms(_normalize_word(raw.decode(errors="ignore"))[0]),
        entries=100_000,
    )

    def compute_term_frequencies(text: bytes) -> tuple[list[str], np.ndarray]:
        words = text.split()
        counts = Counter(term for word in words for term in term_cache[word])
        return list(counts), np.fromiter(counts.values(), float) / max(len(words), 1)

    return compute_term_frequencies


def _find_candidate_toxic_terms(sample: DataFrame, max_terms: int) -> list[Row]:
    """Find terms that qualify for the broad lexicon, or would with one clean document held out.

    ``toxic`` and ``clean`` count the documents containing the term, and ``explained`` counts the
    toxic ones where it is the strongest. ``strength`` sums its term frequency over toxic documents.
    """
    term_udf = make_row_udf(
        _make_term_counter, "struct<term: array<string>, share: array<double>>"
    )
    doc_terms = sample.select(
        "doc_id", "label", evaluate_once(term_udf(text_bytes())).alias("terms")
    )
    doc_terms = materialize(doc_terms.select("doc_id", "label", "terms.*"), "terms")
    term_freqs = repartition_across_cores(doc_terms).select(
        "doc_id", "label", F.inline(F.arrays_zip("term", "share"))
    )
    term_stats = term_freqs.groupBy("term").agg(
        F.count_if(F.col("label") == 1).alias("toxic"),
        F.count_if(F.col("label") == 0).alias("clean"),
        F.sum(F.round(F.col("share") * F.col("label") * 1e9)).alias("strength"),
    )
    candidates = term_stats.filter(_is_toxic(F.col("toxic"), F.col("clean") - 1))
    candidates = materialize(
        candidates.orderBy(F.desc("strength"), "term").limit(max_terms), "toxic-terms"
    )

    # Break ties in strength by taking the longest term, which is the most specific.
    rank_key = F.struct("strength", F.length("term"), "term")
    broad_terms = F.broadcast(
        candidates.filter(_is_toxic(F.col("toxic"), F.col("clean")))
    )
    top_terms = (
        term_freqs.filter("label = 1").join(broad_terms, "term").groupBy("doc_id")
    )
    top_terms = top_terms.agg(F.max_by("term", rank_key).alias("term"))
    top_term_counts = top_terms.groupBy("term").agg(F.count("*").alias("explained"))
    return candidates.join(top_term_counts, "term", "left").fillna(0).collect()


def _is_toxic(toxic_count, clean_count):
    return (toxic_count >= MIN_TOXIC_DOCUMENTS) & (
        toxic_count >= MIN_TOXIC_SHARE * (toxic_count + clean_count)
    )


def _build_lexicon(
    seed_lexicon: Mapping[str, int], candidates: list[Row], held_out_label: int | None
) -> dict[str, int]:
    """Map terms to flags, leaving one document with ``held_out_label`` out of each term's counts."""
    flags = dict(seed_lexicon)
    for row in candidates:
        if _is_toxic(
            row.toxic - (held_out_label == 1), row.clean - (held_out_label == 0)
        ):
            core_flag = _CORE if row.explained > (held_out_label == 1) else 0
            flags[row.term] = flags.get(row.term, 0) | _BROAD | core_flag
    return with_prefixes(flags)


def _feature_column(lexicons: Broadcast, held_out_label: Column) -> Column:
    def make_flag_cache(lexicon: Mapping[str, int]) -> BoundedCache:
        return BoundedCache(lambda raw: word_marks(raw, lexicon))

    def make_extractor():
        flag_caches = {
            label: make_flag_cache(lexicon) for label, lexicon in lexicons.value.items()
        }
        return lambda text, label: extract_features(text, flag_caches[label])

    return make_row_udf(make_extractor, "array<double>")(text_bytes(), held_out_label)


def _add_margin_column(
    features_df: DataFrame, trees: GBTClassificationModel
) -> DataFrame:
    predictions = trees.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return predictions.withColumn("margin", vector_to_array("rawPrediction")[1])
