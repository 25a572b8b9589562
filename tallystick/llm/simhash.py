"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh64_intdigest

from tallystick.llm.frames import (
    join_doc_results,
    materialize_to_storage,
    select_doc_texts,
    limit_arrow_batch_size,
)
from tallystick.llm.hamming_join import build_hamming_edges
from tallystick.operators.graphs import connected_components
from tallystick.operators.keyed import aggregate, adaptive_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Matches the seed of Spark's built-in ``xxhash64``, so shingle hashes can be reproduced in SQL.
_SEED = 42
_HASHES_PER_STEP = 65_536


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and the bigint ``fingerprint`` of its full, ASCII-lowercased text.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates. Text
    shorter than a shingle is treated as a single shingle. Null text or text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = arrow_udf(compute_fingerprints, "bigint")(col("text").cast("binary"))
    return select_doc_texts(docs).select("doc_id", fingerprint.alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    Empty texts are treated like any other, and duplicate rows each produce an output row. ``component_id``
    is null only if every id in the group is null. Fingerprints are deduplicated before the join, so any
    number of exact copies adds only one row to it.
    """
    fingerprints_df = materialize_to_storage(
        fingerprints(docs, shingle_words), "fingerprints"
    )
    distinct_df = materialize_to_storage(
        aggregate(fingerprints_df, ["fingerprint"], first_id="min(doc_id)"),
        "distinct-fingerprints",
    )
    components_df = connected_components(
        build_hamming_edges(distinct_df, max_distance), "one", "other"
    )
    members_df = materialize_to_storage(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        ).selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        ),
        "components",
    )
    component_ids_df = aggregate(
        members_df, ["component"], component_id="min(first_id)"
    )
    labelled_df = adaptive_join(
        members_df,
        materialize_to_storage(component_ids_df, "component-names"),
        ["component"],
        salt_by="fingerprint",
    )
    lookup_df = materialize_to_storage(
        labelled_df.select("fingerprint", "component_id"), "named-components"
    )
    groups_df = adaptive_join(
        fingerprints_df, lookup_df, ["fingerprint"], salt_by="doc_id"
    )
    return groups_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    id_stats_df = aggregate(
        groups_df, ["doc_id"], stays="bool_or(doc_id = component_id)", copies="count(*)"
    )
    duplicates_df = materialize_to_storage(
        id_stats_df.filter("NOT stays OR copies > 1"), "near-duplicates"
    )
    flagged_df = join_doc_results(docs, duplicates_df)
    unique_df = flagged_df.filter("stays IS NULL").select("row.*")
    if duplicates_df.filter("stays").isEmpty():
        return unique_df
    deduplicated_df = aggregate(
        flagged_df.filter("stays"),
        ["doc_id"],
        row="min_by(row, struct(row.text, to_json(row)))",
    )
    return unique_df.union(deduplicated_df.select("row.*"))
