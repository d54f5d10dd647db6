"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

The list is learned by sequential covering (Fürnkranz and Widmer 1994, Cohen 1995). A conjunction of
thresholds is grown on two thirds of the examples until it matches only low-quality documents,
pruned on the other third, and accepted if it passes precision and minimum description length
checks. The documents it matches are removed, and the next rule is learned from the rest. The list
runs as a single Spark CASE expression.
"""

import itertools
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.planning import evaluate_once
from txrisk.llm.columns import pack_columns, text_bytes, unpack_columns
from txrisk.llm.labels import sample_labelled_documents
from txrisk.llm.tasks import make_row_udf

MAX_TRAINING_DOCUMENTS = 20_000
REPEAT_WINDOW_WORDS = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",  # code points inside words
    "n_symbols",  # characters in _SYMBOLS
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by n-grams that occur more than once
    "n_lines",  # non-blank lines
    "n_echoes",  # words identical to the previous word
    "n_capitals",
    "n_digits",
    "n_stops",  # sentence-ending punctuation marks
)

# Documents matching these rules are rejected before the learned rules are evaluated.
BASE_RULES = {
    "too short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}

# Features available to the learned rules, as Spark SQL expressions.
STATISTICS = (
    "n_symbols / greatest(n_words, 1)",
    "n_echoes / greatest(n_words, 1)",
    "n_capitals / greatest(word_chars, 1)",
    "n_digits / greatest(word_chars, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_stops / greatest(n_words, 1)",
    "word_chars / greatest(n_words, 1)",
    "n_words / greatest(n_lines, 1)",
    "n_words",
)

_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Threshold:
    """A condition on ``STATISTICS[statistic]``: ``> value`` if ``above``, else ``<= value``."""

    statistic: int
    above: bool
    value: float

    def sql(self) -> str:
        """Return the condition as a Spark SQL expression."""
        return f"{STATISTICS[self.statistic]} {'>' if self.above else '<='} {self.value!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of thresholds. The first match rejects a document."""

    rules: tuple[tuple[Threshold, ...], ...] = ()

    def sql(self) -> str:
        """Build a CASE over ``COUNT_COLUMNS`` that returns the rejecting rule's name, or null."""
        conditions = BASE_RULES | {
            f"rule {number}": " AND ".join(threshold.sql() for threshold in rule)
            for number, rule in enumerate(self.rules, 1)
        }
        cases = (
            f"  WHEN {condition} THEN '{name}'\n"
            for name, condition in conditions.items()
        )
        return f"CASE\n{''.join(cases)}END"

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``COUNT_COLUMNS``, ``base_failed``, ``rejected_by`` and ``kept``.

        Null and empty texts have no words and are rejected as too short.
        """
        evaluated_df = with_counts(docs).withColumns(
            {
                "base_failed": F.expr(" OR ".join(BASE_RULES.values())),
                "rejected_by": F.expr(self.sql()),
            }
        )
        return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that no rule rejects."""
        return unpack_columns(
            self.judge(pack_columns(docs, "text")).filter("kept"), docs.columns
        )


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over each document's full text."""
    fields = ", ".join(f"{name}: long" for name in COUNT_COLUMNS)
    counts_col = evaluate_once(
        make_row_udf(lambda: _compute_counts, f"struct<{fields}>")(text_bytes())
    )
    counts_df = pack_columns(docs, "text").withColumn("counts", counts_col)
    return unpack_columns(
        counts_df,
        docs.columns,
        **{name: F.col("counts")[name] for name in COUNT_COLUMNS},
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, using at most ``max_documents`` documents.

    Texts too short to have meaningful ratios are excluded from training. If either class has no
    examples, the list is empty and only the base rules apply.
    """
    sample_df = with_counts(
        sample_labelled_documents(docs, labels, column, max_documents, seed)
    )
    train_df = sample_df.filter(f"NOT ({BASE_RULES['too short']})").selectExpr(
        "label", *STATISTICS
    )
    # Deduplicate examples to prevent leakage between the growing and validation sets.
    train_data = np.unique(
        np.array(train_df.collect(), float).reshape(-1, 1 + len(STATISTICS)), axis=0
    )
    return fit_decision_list(train_data[:, 1:], train_data[:, 0] == 0, seed)


def fit_decision_list(
    features: np.ndarray,
    is_bad: np.ndarray,
    seed: int = 0,
    min_precision: float = 0.9,
    max_failures: int = 6,
) -> DecisionList:
    """Learn rules for ``is_bad`` until ``max_failures`` consecutive random splits yield no rule."""
    rng = np.random.default_rng(seed)
    rules, failures = [], 0
    while failures < max_failures and is_bad.any() and not is_bad.all():
        held_out = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            held_out[rng.permutation(np.flatnonzero(class_mask))[1::3]] = True
        rule = _grow_rule(features[~held_out], is_bad[~held_out])
        rule = _prune_rule(rule, features, is_bad, held_out, min_precision)
        matched = _evaluate_rule(rule, features)
        validation_labels = is_bad[matched & held_out]
        meets_precision = (
            validation_labels.size
            and min(validation_labels.mean(), is_bad[matched].mean()) >= min_precision
        )
        if (
            rule
            and meets_precision
            and _reduces_description_length(rule, is_bad, matched)
        ):
            rules.append(rule)
            features = features[~matched]
            is_bad = is_bad[~matched]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> tuple[Threshold, ...]:
    """Greedily add thresholds until only bad examples match. Tighter bounds replace looser ones."""
    thresholds = {}
    while not is_bad.all() and (threshold := _find_best_threshold(features, is_bad)):
        thresholds[threshold.statistic, threshold.above] = threshold
        matched = _evaluate_rule((threshold,), features)
        features = features[matched]
        is_bad = is_bad[matched]
    return tuple(thresholds.values())


def _find_best_threshold(features: np.ndarray, is_bad: np.ndarray) -> Threshold | None:
    """Return the threshold with the highest FOIL gain, halfway between two observed values."""
    best_threshold, best_gain = None, 1e-9
    for feature_idx, column in enumerate(features.T):
        unique_values, value_idx = np.unique(column, return_inverse=True)
        rows_below = np.cumsum(np.bincount(value_idx))[:-1]
        bad_below = np.cumsum(np.bincount(value_idx, is_bad))[:-1]
        rows_above = len(is_bad) - rows_below
        bad_above = is_bad.sum() - bad_below
        split_counts = {True: (bad_above, rows_above), False: (bad_below, rows_below)}
        for above, (true_positives, num_matches) in split_counts.items():
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / num_matches / is_bad.mean()
            )
            if gains.size and gains.max() > best_gain:
                split_idx, best_gain = gains.argmax(), gains.max()
                best_threshold = Threshold(
                    feature_idx,
                    above,
                    _rounded_midpoint(
                        unique_values[split_idx], unique_values[split_idx + 1]
                    ),
                )
    return best_threshold


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to a few significant digits, keeping it between ``low`` and ``high``."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(2, 18))
    return next((value for value in rounded if low < value < high), float(low))


def _prune_rule(
    rule: tuple,
    features: np.ndarray,
    is_bad: np.ndarray,
    held_out: np.ndarray,
    min_precision: float,
) -> tuple[Threshold, ...]:
    """Drop thresholds while the held-out score does not decrease, breaking ties on all examples.

    A rule's score is its true positive count minus the count required to reach ``min_precision``.
    """

    def score_rule(candidate: tuple) -> list[float]:
        matched = _evaluate_rule(candidate, features)
        return [
            is_bad[mask].sum() - min_precision * mask.sum()
            for mask in (matched & held_out, matched)
        ]

    while len(rule) > 1:
        pruned_rule = max(itertools.combinations(rule, len(rule) - 1), key=score_rule)
        if score_rule(pruned_rule) < score_rule(rule):
            break
        rule = pruned_rule
    return rule


def _reduces_description_length(
    rule: tuple[Threshold, ...], is_bad: np.ndarray, matched: np.ndarray
) -> bool:
    """Check whether a rule takes fewer bits to encode than listing the bad examples it matches."""
    bits_saved = is_bad[matched].sum() * np.log2(is_bad[matched].mean() / is_bad.mean())
    return bits_saved > len(rule) * np.log2(2 * len(STATISTICS) * len(is_bad))


def _evaluate_rule(rule: tuple[Threshold, ...], features: np.ndarray) -> np.ndarray:
    matched = np.ones(len(features), bool)
    for threshold in rule:
        matched &= (
            features[:, threshold.statistic] > threshold.value
        ) == threshold.above
    return matched


def _compute_counts(text: bytes) -> tuple[int, ...]:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count_occurrences(_SPACE_AND_CONTINUATION_BYTES),
        count_occurrences(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        sum(map(bytes.__eq__, words, words[1:])),
        count_occurrences(string.ascii_uppercase.encode()),
        count_occurrences(string.digits.encode()),
        count_occurrences(b".!?"),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams():
        return zip(
            *(
                itertools.islice(words, offset, None)
                for offset in range(REPEAT_WINDOW_WORDS)
            )
        )

    # Only n-grams with duplicate hashes are held in memory and compared.
    hashes = np.fromiter(map(hash, iter_ngrams()), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicate_hashes.size:
        return 0
    is_candidate = np.isin(hashes, duplicate_hashes).tolist()
    ngram_counts = Counter(itertools.compress(iter_ngrams(), is_candidate))
    covered = bytearray(len(words))
    for start, ngram in itertools.compress(enumerate(iter_ngrams()), is_candidate):
        if ngram_counts[ngram] > 1:
            covered[start : start + REPEAT_WINDOW_WORDS] = b"\1" * REPEAT_WINDOW_WORDS
    return covered.count(1)
