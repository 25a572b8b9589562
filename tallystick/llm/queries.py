"""Queries that run each corpus operator on a full table in a data directory, with production parameters."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, lower, lpad, sha2

from tallystick.llm import (
    bpe,
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    url_filter,
)
from tallystick.llm.language_model import train_trigram_model
from tallystick.llm.text import declared_language, url_host, strip_markup, words
from tallystick.sources.inputs import resolve_table_path

CONTEXT_TOKENS = 2048

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table with all of its columns."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, table))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a passage from the benchmark."""
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, keep decision, quality probability and failed rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = quality.score_quality(_read_documents(spark, data_dir))
    return scored_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality_probability",
        "faulted_by",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicates of earlier lines, and the removed line numbers."""
    deduplicated_df = line_dedup.drop_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "row.doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.create_rules_df(spark, URL_RULES)
    ).drop("url")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts_df = token_counts.count_tokens(
        _read_documents(spark, data_dir), tokenizer_path
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page. Each row has either a ``doc_id`` or a ``page_id``.

    Pages use their markup, domain suffix and host as signals. Documents only have a source, used as the host.
    """
    docs = _read_documents(spark, data_dir)
    pages = read_corpus_table(spark, data_dir, "pages")
    model = train_trigram_model(docs)
    doc_languages_df = language_id.identify_languages(docs, model, host=col("source"))
    page_languages_df = language_id.identify_languages(
        pages.withColumn("text", strip_markup("html")),
        model,
        key="page_id",
        host=url_host(col("url")),
        declared=declared_language("html"),
    )
    return doc_languages_df.unionByName(page_languages_df, allowMissingColumns=True)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier document's passage, and hash the remaining words."""
    deduplicated_df = substring_dedup.drop_repeated_passages(
        _read_documents(spark, data_dir)
    )
    digest = sha2(array_join(words("text"), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        packed_ids = (
            np.asarray(ids.values).astype("<u4").tobytes() for ids in id_lists
        )
        return pa.array(
            [hashlib.sha256(id_bytes).hexdigest() for id_bytes in packed_ids],
            pa.string(),
        )

    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        "n_tokens",
        arrow_udf(hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def page_texts(
    spark: SparkSession, data_dir: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Extract each page's main text, training on pages with article markup and on ``labelled_df`` if given."""
    pages = read_corpus_table(spark, data_dir, "pages")
    sample_df = html_extraction.sample_pages(
        pages.select("html"), html_extraction.MAX_TRAINING_PAGES // 4
    )
    training_df = html_extraction.label_by_markup(sample_df)
    if labelled_df is not None:
        training_df = training_df.unionByName(labelled_df.select(*training_df.columns))
    model = html_extraction.train_extractor(training_df)
    return html_extraction.extract_main_text(pages, model).select(
        "page_id", "url", "text", "n_chars"
    )
