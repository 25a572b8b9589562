"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate and tokenize documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. All stages but the last preserve the input columns, regardless of their names, and empty
input produces empty output. Documents are keyed by ``doc_id``, so the first stage drops rows where it is null.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallystick.llm import bpe, decontamination, language_id, line_dedup, simhash
from tallystick.llm.frames import materialize_to_storage, exclude_docs
from tallystick.llm.language_model import train_trigram_model
from tallystick.llm.queries import read_corpus_table
from tallystick.llm.text import WORD_CHARACTER
from tallystick.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is unknown or uncertain, including those with null or empty text.

    The trigram model is trained on the labels in the ``documents`` table under ``sf_dir``. A document's own
    ``lang`` is neither used for prediction nor modified, and its ``source`` is used as the host. If any row
    is rejected, all rows with the same id are dropped.
    """
    model = train_trigram_model(read_corpus_table(spark, sf_dir, "documents"))
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    return exclude_docs(
        docs_with_id,
        language_id.identify_languages(docs_with_id, model, host=col("source")).filter(
            "NOT accepted"
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, update ``n_chars``, and drop documents left without words.

    A document with no removed lines, such as one with null or empty text, is returned unchanged.
    """
    is_unchanged = size("removed_lines") == 0
    deduped_df = line_dedup.drop_repeated_lines(docs).filter(
        is_unchanged | col("text").rlike(WORD_CHARACTER)
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded_text`` to every row. Null text produces no tokens."""
    return bpe.encode_and_decode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder with the tables documents and benchmark")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
