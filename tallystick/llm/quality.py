"""Document quality scoring with weak supervision, using only DataFrame functions.

Each rule (labeling function) votes good or bad, or abstains. Expectation-maximization estimates each rule's
accuracy on good and bad documents from the votes alone (Dawid and Skene, 1979). Documents are kept based on
their posterior probability of being good, so a single unreliable rule cannot reject a document.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    exp,
    expr,
    get,
    length,
    lit,
    regexp_count,
    size,
    split,
    when,
)

from tallystick.llm.frames import materialize_to_storage, select_doc_texts
from tallystick.llm.text import WORD_CHARACTER, words

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The driver collects one count per vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Ratios are unreliable below this word count, so every rule abstains.
_MIN_VOTING_WORDS = 20

# Priors, weighted as this many pseudo-documents. They assume that a rule rarely flags a good document and
# detects only one kind of bad document.
_PRIOR_DOCUMENTS = 20
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.35

# A word in which only the first letter may be uppercase, with at most one punctuation mark at each end.
_PLAIN_WORD = r"\p{P}?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+\p{P}?"

# Each of these metrics counts the matches of a regex in the text.
_PATTERN_COUNTS = {
    "n_symbols": "[#*$%&|<>]",
    "n_plain_words": rf"(?<!{WORD_CHARACTER}){_PLAIN_WORD}(?!{WORD_CHARACTER})",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_mark_runs": r"[!?#*$%&|<>=~^]{2,}",
    "n_sentences": rf"[.!?。](?<![.!?]{{2}})(?!{WORD_CHARACTER})",
}


class LabelingFunction(NamedTuple):
    """A rule with two SQL predicates over the ``compute_quality_metrics`` columns. It abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        return expr(
            f"CASE WHEN n_words < {_MIN_VOTING_WORDS} THEN {ABSTAIN} WHEN {self.bad_if} THEN {BAD} "
            f"WHEN {self.good_if} THEN {GOOD} ELSE {ABSTAIN} END"
        )


LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"
    ),
    LabelingFunction(
        "plain_words", "n_plain_words > 0.85 * n_words", "n_plain_words < 0.7 * n_words"
    ),
    LabelingFunction(
        "capitals", "n_capital_runs < 0.05 * n_words", "n_capital_runs > 0.25 * n_words"
    ),
    LabelingFunction(
        "mark_runs", "n_mark_runs < 0.01 * n_words", "n_mark_runs > 0.1 * n_words"
    ),
    LabelingFunction(
        "repeated_phrases",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.25 * n_words",
    ),
    LabelingFunction(
        "stutter", "n_stutters < 0.03 * n_words", "n_stutters > 0.15 * n_words"
    ),
    LabelingFunction(
        "repeated_lines",
        "n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
        "n_dup_lines > 0.3 * n_lines",
    ),
    LabelingFunction(
        "vocabulary",
        "n_distinct_words > 5.5 * sqrt(n_words)",
        "n_distinct_words < 4 * sqrt(n_words)",
    ),
    LabelingFunction(
        "word_length",
        "word_chars / n_words BETWEEN 4 AND 7",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    LabelingFunction(
        "sentences",
        "n_sentences / n_words BETWEEN 0.025 AND 0.3",
        "n_sentences < 0.01 * n_words",
    ),
)


class LabelModel(NamedTuple):
    """The fraction of good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: list[float]
    accuracy_on_bad: list[float]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def vote_log_odds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return how much each rule's good vote and bad vote add to the log odds that a document is good."""
        accuracy_on_good = np.array(self.accuracy_on_good)
        accuracy_on_bad = np.array(self.accuracy_on_bad)
        return np.log(accuracy_on_good / (1 - accuracy_on_bad)), np.log(
            (1 - accuracy_on_good) / accuracy_on_bad
        )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_iterations: int = 500,
) -> LabelModel:
    """Fit the label model by expectation-maximization, given the document count for each vote pattern."""
    votes = np.array(sorted(pattern_counts)).reshape(len(pattern_counts), n_rules)
    counts = np.array(
        [pattern_counts[pattern] for pattern in sorted(pattern_counts)], float
    )
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    voted = votes != ABSTAIN

    def smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float):
        return (
            (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)
        ).tolist()

    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        [_PRIOR_ACCURACY_ON_GOOD] * n_rules,
        [_PRIOR_ACCURACY_ON_BAD] * n_rules,
    )
    for _ in range(max_iterations):
        good_weights, bad_weights = model.vote_log_odds()
        expected_good = counts / (
            1
            + np.exp(
                -(
                    model.prior_log_odds()
                    + voted_good @ good_weights
                    + voted_bad @ bad_weights
                )
            )
        )
        expected_bad = counts - expected_good
        accuracy_on_good = smooth_rate(
            expected_good @ voted_good, expected_good @ voted, _PRIOR_ACCURACY_ON_GOOD
        )
        accuracy_on_bad = smooth_rate(
            expected_bad @ voted_bad, expected_bad @ voted, _PRIOR_ACCURACY_ON_BAD
        )
        # Clamp the accuracy so that a rule can become uninformative, but its votes are never inverted.
        accuracy_on_bad = np.maximum(
            accuracy_on_bad, 1 - np.array(accuracy_on_good)
        ).tolist()
        prev_model = model
        model = LabelModel(
            smooth_rate(expected_good.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            accuracy_on_good,
            accuracy_on_bad,
        )
        if np.allclose(np.hstack(model), np.hstack(prev_model), rtol=0, atol=1e-9):
            break
    return model


def _filter_duplicate_keys(sorted_array: str, key_template: str) -> str:
    """Return SQL that keeps the entries of a sorted array whose key occurs more than once.

    ``key_template`` is a format string that builds the key expression from an entry.
    """
    current_key, prev_key, next_key = (
        key_template.format(entry)
        for entry in (
            "entry",
            f"get({sorted_array}, n - 1)",
            f"get({sorted_array}, n + 1)",
        )
    )
    return f"filter({sorted_array}, (entry, n) -> {current_key} = {prev_key} OR {current_key} = {next_key})"


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Count the ``words`` covered by a word trigram that occurs more than once in the same text.

    Trigrams are first sorted as integers, with the hash in the high bits and the position in the low bits.
    Only those with a duplicate hash are then sorted and compared as strings, so the count is exact.
    """
    start_words_expr = "slice(words, 1, greatest(size(words) - 2, 0))"
    sort_key_expr = "shiftleft(xxhash64(word, words[n + 1], words[n + 2]), 32) | n"
    duplicate_hashes_expr = _filter_duplicate_keys("hashed", "shiftright({}, 32)")
    trigram_expr = (
        "struct(array_join(slice(words, start + 1, 3), ' ') AS phrase, start)"
    )
    return (
        df.selectExpr(
            "*",
            f"sort_array(transform({start_words_expr}, (word, n) -> {sort_key_expr})) AS hashed",
        )
        .selectExpr(
            "*",
            f"transform({duplicate_hashes_expr}, entry -> int(entry & {2**31 - 1})) AS alike",
        )
        .selectExpr(
            "*", f"sort_array(transform(alike, start -> {trigram_expr})) AS spelled"
        )
        .selectExpr(
            "*", f"{_filter_duplicate_keys('spelled', '{}.phrase')}.start AS repeated"
        )
        .selectExpr(
            "*",
            "size(array_distinct(flatten(transform(repeated, n -> array(n, n + 1, n + 2))))) AS covered",
        )
    )


def compute_quality_metrics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the bigint metrics that the rules vote on, computed over each full text without a shuffle."""
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    tokenized_df = _with_repeated_word_count(
        select_doc_texts(docs_df).withColumns(
            {"words": words("text"), "lines": non_blank_lines}
        )
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("covered"),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_stutters": expr(
            "size(filter(words, (word, n) -> word = get(words, n - 1)))"
        ),
        **{
            name: regexp_count("text", lit(pattern))
            for name, pattern in _PATTERN_COUNTS.items()
        },
    }
    return tokenized_df.select(
        "doc_id",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )


def estimate_accuracies(
    metrics_df: DataFrame, rules: Sequence[LabelingFunction] = LABELING_FUNCTIONS
) -> LabelModel:
    """Fit the label model to the rules' votes on all documents in ``metrics_df``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules, not {len(rules)}")
    pattern_rows = (
        metrics_df.groupBy(*(rule.vote() for rule in rules)).count().collect()
    )
    return fit_label_model(
        {tuple(row[:-1]): row[-1] for row in pattern_rows}, len(rules)
    )


def score_quality(
    docs_df: DataFrame,
    rules: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's quality metrics, ``base_failed``, ``quality_probability``, ``faulted_by`` and ``kept``.

    A text fails outright if it has fewer than 50 words (including null and empty texts), or if more than half
    of its words are in repeated trigrams. Otherwise it is kept if its probability is at least ``min_probability``.
    Duplicate rows and rows with a null ID are scored and counted like any other; extra input columns are ignored.
    """
    metrics_df = materialize_to_storage(
        compute_quality_metrics(docs_df), "quality-measures"
    )
    model = estimate_accuracies(metrics_df, rules)
    log_odds = lit(model.prior_log_odds())
    for rule, good_weight, bad_weight in zip(rules, *model.vote_log_odds()):
        log_odds += get(
            array(lit(float(bad_weight)), lit(0.0), lit(float(good_weight))),
            rule.vote() - BAD,
        )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    failed_rules = array(*(when(rule.vote() == BAD, rule.name) for rule in rules))
    scored_df = metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "quality_probability": 1 / (1 + exp(-log_odds)),
            "faulted_by": array_compact(failed_rules),
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )
