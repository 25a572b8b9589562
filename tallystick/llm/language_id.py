"""Identify languages by Bayesian fusion of text likelihoods and source metadata.

    posterior  ~  host prior  x  text likelihood  x  P(declared language)  x  P(top-level domain)

Priors and hint reliabilities are estimated from the corpus by aggregating the text-only probabilities. Each
host's language distribution is smoothed towards its domain's, and each domain's towards the corpus's. The
likelihood dominates for long texts, while short or ambiguous texts rely more on the prior and the hints.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
)

from tallystick.llm.frames import materialize_to_storage, map_lookup
from tallystick.llm.language_model import UNDETERMINED, TrigramModel, log_likelihoods
from tallystick.llm.text import ascii_lower
from tallystick.operators.keyed import aggregate, adaptive_join

MIN_PROBABILITY = 0.65

# Country-code top-level domains in which each language is dominant.
LANGUAGE_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Smoothing pseudocount: the parent level's prior is weighted as this many texts.
_PARENT_WEIGHT = 10.0

# Prior probability that a hint is correct, and the upper bound on its estimated reliability.
_PRIOR_RELIABILITY = 0.8
_MAX_RELIABILITY = 0.99

# The registered domain: the last two labels of a host, or three under a public suffix such as co.uk.
_DOMAIN = r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"
_HINTS = ("declared", "suffix")


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0d, (total, part) -> total + part)"


def _with_normalized_weights(
    df: DataFrame, weights_expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the SQL array ``weights_expr`` normalized to sum to one."""
    weighted = df.selectExpr("*", f"{weights_expr} AS weights")
    totals_expr = f"array_repeat({_array_sum('weights')}, size(weights))"
    normalized = expr(
        f"zip_with(weights, {totals_expr}, (part, total) -> part / total)"
    )
    return weighted.withColumn(output_col, normalized).drop("weights")


def _smooth_prior(
    df: DataFrame, group_counts_col: str, member_counts_col: str
) -> DataFrame:
    """Update ``prior`` with a group's leave-one-out counts, which exclude the current member's contribution."""
    leave_one_out_expr = f"zip_with({group_counts_col}, {member_counts_col}, (everyone, self) -> greatest(everyone - self, 0d))"
    smoothed_expr = f"zip_with({leave_one_out_expr}, prior, (count, share) -> count + {_PARENT_WEIGHT}d * share)"
    return _with_normalized_weights(df, f"coalesce({smoothed_expr}, prior)", "prior")


def _with_priors(evidence: DataFrame, corpus_counts: Sequence[float]) -> DataFrame:
    """Add each text's ``prior``, estimated from the corpus, its domain's other hosts and its host's other texts."""
    num_languages = len(corpus_counts)

    def sum_elementwise(array_col: str) -> str:
        return f"array({', '.join(f'sum({array_col}[{i}])' for i in range(num_languages))})"

    valid_evidence = evidence.filter("host <> '' AND by_text IS NOT NULL")
    hosts = aggregate(valid_evidence, ["host"], host_counts=sum_elementwise("by_text"))
    domain = coalesce(nullif(regexp_extract("host", _DOMAIN, 1), lit("")), "host")
    hosts = materialize_to_storage(hosts.withColumn("domain", domain), "host-languages")
    domains = materialize_to_storage(
        aggregate(hosts, ["domain"], domain_counts=sum_elementwise("host_counts")),
        "domain-languages",
    )
    row_bytes = f"{128 + 16 * num_languages} + 2 * octet_length(domain)"
    hosts = materialize_to_storage(
        adaptive_join(hosts, domains, ["domain"], row_bytes=row_bytes, salt_by="host"),
        "host-priors",
    )

    corpus_prior = [
        (count + 1) / (sum(corpus_counts) + num_languages) for count in corpus_counts
    ]
    joined = adaptive_join(
        evidence, hosts, ["host"], row_bytes=row_bytes, salt_by="id"
    ).withColumn("prior", lit(corpus_prior))
    return _smooth_prior(
        _smooth_prior(joined, "domain_counts", "host_counts"), "host_counts", "by_text"
    )


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    *,
    key: str = "doc_id",
    host: Column | None = None,
    declared: Column | None = None,
    min_probability: float = MIN_PROBABILITY,
    suffixes: Mapping[str, Sequence[str]] = LANGUAGE_SUFFIXES,
) -> DataFrame:
    """Return ``key``, ``language``, its ``probability``, ``text_language`` and ``accepted`` for each row.

    ``host`` is a web host or other source identifier, and ``declared`` is a language tag such as ``en-GB``.
    Either is ignored if omitted, null or unknown. ``text_language`` is the prediction from ``text`` alone.

    A row is rejected if its probability is below ``min_probability`` or its language is ``und``, meaning the text
    matches none of the model's languages or has no letters, like null and empty texts (probability zero). Ties are
    broken alphabetically. Duplicate rows and null keys are classified and counted like any other row.
    """
    spark = df.sparkSession
    num_languages = len(model.languages)
    language_to_index = {
        language.lower(): i for i, language in enumerate(model.languages[:-1])
    }
    suffix_to_index = {
        suffix: i
        for language, i in language_to_index.items()
        for suffix in suffixes.get(language, ())
    }
    host, declared = (
        ascii_lower(lit(hint).cast("string")) for hint in (host, declared)
    )
    host = regexp_replace(host, r"^.*@|\.?(:\d*)?\z", "")
    evidence = df.select(
        col(key).alias("id"),
        host.alias("host"),
        map_lookup(
            regexp_extract(declared, "[a-z]+", 0), language_to_index, "int"
        ).alias("declared"),
        map_lookup(
            regexp_extract(host, r"\.([a-z]+)\z", 1), suffix_to_index, "int"
        ).alias("suffix"),
        log_likelihoods(spark, model, "text").alias("by_text"),
    )
    evidence = materialize_to_storage(
        _with_normalized_weights(
            evidence, "transform(by_text, score -> exp(score))", "by_text"
        ),
        "language-evidence",
    )

    def build_reliability_expr(hint: str) -> str:
        agreement = f"get(by_text, {hint})"
        smoothed_agreement = (
            f"coalesce(sum({agreement}), 0) + {_PARENT_WEIGHT * _PRIOR_RELIABILITY}d"
        )
        agreement_rate = (
            f"({smoothed_agreement}) / (count({agreement}) + {_PARENT_WEIGHT}d)"
        )
        return f"least(greatest({agreement_rate}, 1 / {num_languages}), {_MAX_RELIABILITY}d)"

    corpus_stats = evidence.selectExpr(
        f"array({', '.join(f'coalesce(sum(by_text[{i}]), 0d)' for i in range(num_languages))}) AS counts",
        *(f"{build_reliability_expr(hint)} AS {hint}" for hint in _HINTS),
    ).first()
    # A hint is correct with probability equal to its reliability, and otherwise uniform over the other languages.
    hint_likelihood_expr = " * ".join(
        f"if({hint} = place, {corpus_stats[hint] * max(num_languages - 1, 1) / (1 - corpus_stats[hint])}d, 1d)"
        for hint in _HINTS
    )
    joint_expr = f"transform(zip_with(prior, by_text, (before, text) -> before * text), (both, place) -> both * {hint_likelihood_expr})"
    posteriors = _with_normalized_weights(
        _with_priors(evidence, corpus_stats["counts"]), joint_expr, "posterior"
    )

    def argmax_language(array_col: str) -> Column:
        index = array_position(array_col, array_max(array_col)).cast("int") - 1
        return coalesce(get(lit(list(model.languages)), index), lit(UNDETERMINED))

    predictions = posteriors.select(
        col("id").alias(key),
        argmax_language("posterior").alias("language"),
        coalesce(array_max("posterior"), lit(0.0)).alias("probability"),
        argmax_language("by_text").alias("text_language"),
    )
    return predictions.withColumn(
        "accepted",
        (predictions.language != UNDETERMINED)
        & (predictions.probability >= min_probability),
    )
