"""Exact and near-duplicate line removal.

Each line is treated as a set of tokens and is removed if its Jaccard similarity with any earlier line in the
corpus is at least the threshold. The similarity join is exact and uses prefix filtering (Xiao, Wang, Lin and
Yu, 2008): tokens are ordered from rare to common, and only lines that share a prefix token are compared. The
length, positional and bitmap filters (Sandes, Teodoro and Melo, 2017) prune pairs that cannot reach the
threshold, and the remaining candidates are verified. Tokens are identified by a 64-bit hash, and whole lines
by a 128-bit hash.

By default, every step uses DataFrame functions. With ``in_python``, the two most expensive steps run in
``line_arrays`` instead, with identical results.
"""

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, split

from tallystick.llm import line_arrays
from tallystick.llm.frames import (
    materialize_to_storage,
    select_doc_texts,
    wrap_in_struct,
)
from tallystick.operators.hot_keys import sample_split_points
from tallystick.operators.keyed import (
    aggregate,
    adaptive_join,
    salted_join,
    bloom_prefilter,
)
from tallystick.runtime import cached
from tallystick.settings import MIN_SLICE_ROWS, Setting

THRESHOLD = 0.8

# When more than this many similarly sized lines share an index token, they form a dense cluster and are first
# compared with its earliest line.
CROWD_LINES = Setting("spark.tallystick.crowdLines", 32)

_CELL_BITS = 18
_CELL = f"shiftrightunsigned(token, {64 - _CELL_BITS})"
_BLOCK_BITS = 15
_BLOCK_CELLS = 1 << (_CELL_BITS - _BLOCK_BITS)
_PLACE = ["doc_id", "line_no"]
_OTHER_PLACE = [f"other_{name}" for name in _PLACE]
_SKETCH = [*_PLACE, "size", "rest", "bits", "half_bits"]

# Disable dictionary encoding for hash columns: Parquet would build a dictionary per row group, then discard it.
_PLAIN_HASHES = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("bits", "half_bits", "prefix.list.element")
}

# Check with contains() first, which is several times faster than replace().
_SPACED = r"if(contains(line, '\r') OR contains(line, '\t'), replace(replace(line, '\r', ' '), '\t', ' '), line)"
_TOKEN_SET = f"array_remove(array_distinct(transform(split({_SPACED}, ' '), token -> xxhash64(token))), xxhash64(''))"

# Checking the first character usually short-circuits the regex, which has to decode the whole line.
_HAS_TOKEN = r"ascii(line) > 32 OR line RLIKE '[^ \t\r]'"


def _ceil_fraction(share: Fraction, size: str) -> str:
    """Return a SQL expression for ``ceil(share * size)`` using integer arithmetic."""
    return f"int(({share.numerator}L * ({size}) + {share.denominator - 1}) div {share.denominator})"


def _count_token_buckets(lines: DataFrame) -> DataFrame:
    """Count tokens per hash bucket, returning a ``counts`` array for each non-empty ``block`` of adjacent buckets.

    With one row per bucket, a task's hash table would exceed the CPU cache and each token would cause a cache miss.
    """
    tokens_df = lines.selectExpr("explode_outer(tokens) AS token").filter(
        "token IS NOT NULL"
    )
    count_exprs = ", ".join(
        f"count_if(({_CELL} & {_BLOCK_CELLS - 1}) = {offset})"
        for offset in range(_BLOCK_CELLS)
    )
    block_col = expr(f"shiftrightunsigned(token, {64 - _BLOCK_BITS}) AS block")
    return aggregate(tokens_df, [block_col], counts=f"array({count_exprs})")


def _build_frequency_masks(lines: DataFrame) -> Column:
    """Build one XOR mask per hash bucket that replaces a token's top byte with its log frequency in ``lines``.

    Tokens are counted in a fixed number of buckets. A rare token that collides with a common one only sorts
    later, and the join is exact under any token order.
    """
    mask_expr = f"tinyint(least(int(3 * log2(holders)), 127) ^ shiftright(shiftleft(block, {64 - _BLOCK_BITS}), 56))"
    blocks_df = _count_token_buckets(lines).selectExpr(
        "block", f"transform(counts, holders -> {mask_expr}) AS flips"
    )
    sorted_blocks_df = blocks_df.selectExpr(
        "sort_array(collect_list(struct(block, flips))) AS used"
    )
    # Repeat each block to backfill the empty blocks before it, so the array can be indexed by bucket number.
    backfill_expr = "transform(used, (own, n) -> array_repeat(own.flips, int(own.block - if(n = 0, -1, used[n - 1].block))))"
    # A scalar subquery is sent to tasks as one packed array. A literal would be printed in every plan Spark retains.
    return materialize_to_storage(
        sorted_blocks_df.selectExpr(f"flatten(flatten({backfill_expr})) AS flips"),
        "token-rarity",
    ).scalar()


def _build_line_signatures(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Replace each line's ``tokens`` set with its ``size``, a bitmap, and a ``prefix`` of its rarest tokens.

    Each bit in ``bits`` is the parity of the number of tokens that hash to it. This is a weak filter for long
    lines, so they also get ``half_bits``, the same bitmap computed over half of the token hash space.
    """
    toggle_bit_expr = "bits ^ shiftleft(1L, int(shiftright(token, 32)))"
    # Reference ``flips`` only once so it is inlined, not copied to each row. A non-nullable rank sorts as a primitive.
    rank_expr = f"shiftleft(bigint(coalesce(get(flips, int({_CELL})), 0Y)), 56) ^ token"
    ranked_df = lines.withColumn("flips", _build_frequency_masks(lines)).selectExpr(
        "* EXCEPT (tokens, flips)",
        f"aggregate(tokens, 0L, (bits, token) -> {toggle_bit_expr}) AS bits",
        f"""CASE WHEN size(tokens) > 64 THEN aggregate(tokens, 0L, (bits, token) -> if(token < 0L, {toggle_bit_expr}, bits))
            END AS half_bits""",
        f"sort_array(transform(tokens, token -> {rank_expr})) AS ranks",
    )
    rarest_tokens_expr = (
        f"slice(ranks, 1, size(ranks) - {_ceil_fraction(threshold, 'size(ranks)')} + 1)"
    )
    prefix_expr = f"transform({rarest_tokens_expr}, rank -> hash(rank)) AS prefix"
    return ranked_df.selectExpr("* EXCEPT (ranks)", "size(ranks) AS size", prefix_expr)


def _drop_exact_duplicates(signatures_df: DataFrame) -> DataFrame:
    earliest_expr = "min(struct(doc_id, line_no, size, bits, half_bits, prefix))"
    deduplicated_df = aggregate(
        signatures_df, ["low_digest", "high_digest"], line=earliest_expr
    )
    return materialize_to_storage(
        deduplicated_df.select("line.*").filter("size > 0"),
        "distinct-lines",
        _PLAIN_HASHES,
    )


def _get_distinct_lines(
    texts: DataFrame, threshold: Fraction, in_python: bool
) -> DataFrame:
    """Return the signature and first occurrence of each distinct line that has tokens."""
    lines = texts.selectExpr(
        "doc_id", r"posexplode_outer(split(text, '\n')) AS (line_no, line)"
    )
    lines = lines.selectExpr(
        "*", "xxhash64(1, line) AS low_digest", "xxhash64(2, line) AS high_digest"
    )
    if in_python:
        return _drop_exact_duplicates(
            line_arrays.build_line_signatures(texts, lines, threshold)
        )
    # Cache the tokens: they are read twice, for counting and ranking, and tokenizing costs more than either.
    with cached(
        lines.selectExpr("* EXCEPT (line)", f"{_TOKEN_SET} AS tokens"),
        StorageLevel.DISK_ONLY,
    ) as token_sets_df:
        return _drop_exact_duplicates(_build_line_signatures(token_sets_df, threshold))


def _build_postings(lines: DataFrame, min_overlap: str) -> DataFrame:
    """Return one row per prefix ``token`` that could be the first of ``min_overlap`` tokens shared with another line.

    Each token is hashed with the line's size ``band``. ``rest`` counts the line's remaining tokens, including this one.
    """
    prefix_expr = f"slice(prefix, 1, size - {min_overlap} + 1)"
    exploded_df = lines.selectExpr(
        "* EXCEPT (prefix)", f"posexplode_outer({prefix_expr}) AS (position, token)"
    )
    passthrough_cols = "* EXCEPT (position, token, band)"
    return exploded_df.selectExpr(
        passthrough_cols, "hash(token, band) AS token", "size - position AS rest"
    )


def _build_probe_postings(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Build postings for the probe side (the larger line of a pair), using the full prefix."""
    return _build_postings(lines, _ceil_fraction(threshold, "size"))


def _build_index_postings(
    lines: DataFrame, threshold: Fraction, min_probe_size: str = "size"
) -> DataFrame:
    """Build postings for the index side (the smaller line of a pair). The prefix shrinks as ``min_probe_size`` grows."""
    return _build_postings(
        lines, _ceil_fraction(threshold / (1 + threshold), f"size + {min_probe_size}")
    )


def _build_banded_postings(
    lines: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Build probe and index postings in power-of-two size bands, so lines of very different sizes never join.

    A line probes its own band and is indexed in every band up to that of the largest line it could match.
    """
    max_match_size = f"{threshold.denominator}L * size div {threshold.numerator}"
    own_band, max_band = (
        f"length(bin({size})) - 1" for size in ("size", max_match_size)
    )
    banded_df = lines.selectExpr(
        "*", f"explode_outer(sequence({own_band}, {max_band})) AS band"
    )
    probes_df = _build_probe_postings(
        lines.selectExpr("*", f"{own_band} AS band"), threshold
    )
    return probes_df, _build_index_postings(
        banded_df, threshold, "greatest(size, shiftleft(1L, band))"
    )


def _add_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed({name: f"other_{name}" for name in _SKETCH})


def _filter_candidates(pairs_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the joined posting pairs that pass the bitmap, length and positional filters, excluding self-pairs."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    total_size = "(size + other_size)"
    full_xor = "(bits ^ other_bits)"
    half_xor = "(half_bits ^ other_half_bits)"

    def within_hamming_bound(distance_expr: str) -> str:
        return f"{denominator + numerator}L * ({distance_expr}) <= {denominator - numerator}L * {total_size}"

    return (
        pairs_df.filter(within_hamming_bound(f"bit_count({full_xor})"))
        .filter(
            f"{denominator}L * least(size, other_size) >= {numerator}L * greatest(size, other_size)"
        )
        .filter(
            f"{denominator + numerator}L * least(rest, other_rest) >= {numerator}L * {total_size}"
        )
        .filter(
            within_hamming_bound(
                f"coalesce(bit_count({half_xor}) + bit_count({half_xor} ^ {full_xor}), 0)"
            )
        )
        .filter("doc_id <> other_doc_id OR line_no <> other_line_no")
    )


def _select_distinct_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of line keys, with the earlier line in the ``other_`` columns."""
    left_key = "struct(doc_id, line_no)"
    right_key = "struct(other_doc_id AS doc_id, other_line_no AS line_no)"
    ordered_df = pairs_df.selectExpr(
        f"greatest({left_key}, {right_key}) AS later",
        f"least({left_key}, {right_key}) AS earlier",
    )
    return (
        ordered_df.select("later.*", "earlier.*")
        .toDF(*_PLACE, *_OTHER_PLACE)
        .distinct()
    )


def _with_cluster_band(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", "int(2 * log2(size)) AS band")


def _find_dense_clusters(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each dense cluster's ``token``, line count (``members``) and lowest document ID (``first_doc_id``)."""
    index_df = _build_index_postings(_with_cluster_band(lines), threshold)
    token_stats_df = aggregate(
        index_df, ["token"], members="count(*)", first_doc_id="min(doc_id)"
    )
    return materialize_to_storage(
        token_stats_df.filter(f"members > {CROWD_LINES.value(lines.sparkSession)}"),
        "crowds",
    )


def _find_cluster_candidates(
    lines: DataFrame, clusters_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each line with the earliest line of every dense cluster its prefix matches, then apply the filters."""
    lines = _with_cluster_band(lines)
    index_df = _build_index_postings(
        bloom_prefilter(lines, clusters_df.selectExpr("first_doc_id AS doc_id")),
        threshold,
    )
    first_doc_df = adaptive_join(
        index_df, clusters_df, ["token"], "inner", salt_by="doc_id"
    ).filter("doc_id = first_doc_id")
    representatives_df = aggregate(
        first_doc_df, ["token"], head=f"min(struct({', '.join(_SKETCH)}))"
    ).select("token", "head.*")
    representatives_df = materialize_to_storage(
        _add_other_prefix(representatives_df), "crowd-heads"
    )
    return _filter_candidates(
        adaptive_join(
            _build_probe_postings(lines, threshold),
            representatives_df,
            ["token"],
            "inner",
            salt_by="doc_id",
        ),
        threshold,
    )


def _find_all_candidates(
    lines: DataFrame, clusters_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all line pairs that pass the filters and are not both ``settled``, salting the index for hot tokens."""
    probes_df, index_df = _build_banded_postings(lines, threshold)
    # A band spans only a few clusters, so a token can be hot only if it has a large cluster.
    large_clusters_df = clusters_df.filter(
        f"4 * members >= {MIN_SLICE_ROWS.value(lines.sparkSession)}"
    )
    split_points = (
        [] if large_clusters_df.isEmpty() else sample_split_points(index_df, ["token"])
    )
    # Settled lines use the token's bitwise complement as their join key, under which only unsettled lines are indexed.
    unsettled_index_df = bloom_prefilter(
        index_df.filter("settled IS NULL"), probes_df.filter("settled").select("token")
    )
    index_df = _add_other_prefix(
        index_df.select("token", *_SKETCH).union(
            unsettled_index_df.selectExpr("~token", *_SKETCH)
        )
    )
    probes_df = probes_df.selectExpr("if(settled, ~token, token) AS token", *_SKETCH)
    pairs_df = salted_join(
        index_df,
        probes_df.hint("merge"),
        ["token"],
        "inner",
        salt_by=", ".join(_OTHER_PLACE),
        cuts=split_points,
    )
    return _filter_candidates(pairs_df, threshold).filter("other_size <= size")


def _load_token_sets(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Recompute ``tokens`` for the line keys in ``places``. Few lines need them again, so they are not kept cached."""
    line_numbers_df = materialize_to_storage(
        aggregate(places, ["doc_id"], numbers="collect_set(line_no)"), "wanted-lines"
    )
    selected_lines_df = (
        adaptive_join(
            texts,
            line_numbers_df,
            ["doc_id"],
            "inner",
            row_bytes="64 + 4 * size(numbers)",
            salt_by="text",
        )
        .selectExpr("doc_id", "numbers", r"split(text, '\n') AS lines")
        .selectExpr(
            "doc_id",
            "inline_outer(transform(numbers, n -> struct(n AS line_no, get(lines, n) AS line)))",
        )
    )
    return materialize_to_storage(
        selected_lines_df.selectExpr(*_PLACE, f"{_TOKEN_SET} AS tokens"),
        "candidate-lines",
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later line's key for each candidate pair whose exact Jaccard similarity meets the threshold."""
    candidates = materialize_to_storage(candidates, "line-candidates")
    if candidates.isEmpty():
        return candidates.select(*_PLACE)
    token_sets_df = _load_token_sets(
        candidates.select(*_PLACE).union(candidates.select(*_OTHER_PLACE)), texts
    )
    pairs_df = candidates
    for col_prefix, salt_col in (("", "other_doc_id"), ("other_", "doc_id")):
        join_keys = [f"{col_prefix}{name}" for name in _PLACE]
        side_tokens_df = token_sets_df.toDF(*join_keys, f"{col_prefix}tokens")
        split_points = sample_split_points(candidates, join_keys)
        pairs_df = salted_join(
            pairs_df,
            side_tokens_df,
            join_keys,
            "inner",
            salt_by=salt_col,
            cuts=split_points,
        )
    min_overlap = _ceil_fraction(
        threshold / (1 + threshold), "size(tokens) + size(other_tokens)"
    )
    matched_df = pairs_df.filter(
        f"size(array_intersect(tokens, other_tokens)) >= {min_overlap}"
    )
    return materialize_to_storage(
        matched_df.select(*_PLACE).distinct(), "matched-lines"
    )


def find_unique_lines(
    docs_df: DataFrame, threshold: float = THRESHOLD, in_python: bool = False
) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of lines that have tokens and match no earlier line.

    Exact duplicates are dropped by hash. Near-duplicates in a dense cluster are compared with its earliest line
    and marked ``settled`` if they match. The main join then skips pairs of settled lines, so neither kind of
    group produces a quadratic number of pairs.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < exact_threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    texts = select_doc_texts(docs_df).filter("doc_id IS NOT NULL")
    lines = _get_distinct_lines(texts, exact_threshold, in_python)
    clusters_df = _find_dense_clusters(lines, exact_threshold)
    settled_df = _verified(
        _select_distinct_pairs(
            _find_cluster_candidates(lines, clusters_df, exact_threshold)
        ),
        texts,
        exact_threshold,
    )
    flagged_df = adaptive_join(
        lines, settled_df.withColumn("settled", lit(True)), _PLACE, salt_by="size"
    )
    candidates = (
        line_arrays.find_candidate_pairs(flagged_df, exact_threshold)
        if in_python
        else _find_all_candidates(flagged_df, clusters_df, exact_threshold)
    )
    matched_df = _verified(
        _select_distinct_pairs(candidates).join(settled_df, _PLACE, "anti"),
        texts,
        exact_threshold,
    )
    return lines.select(*_PLACE).join(settled_df.union(matched_df), _PLACE, "anti")


def drop_repeated_lines(
    docs_df: DataFrame, threshold: float = THRESHOLD, in_python: bool = False
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its deduplicated ``text`` and zero-based ``removed_lines``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. A line can match any earlier
    line, including one in the same document or one that is itself removed. Tokens are split on spaces, tabs
    and carriage returns, and compared without normalization. Lines with no tokens are kept, and null or empty
    texts are returned unchanged. Rows with a null ID are excluded from deduplication; rows that share an ID
    are treated as one document and keep the same lines.
    """
    unique_lines_df = aggregate(
        find_unique_lines(docs_df, threshold, in_python),
        ["doc_id"],
        originals="collect_list(line_no)",
    )
    non_blank_lines_expr = f"array_compact(transform(lines, (line, number) -> if({_HAS_TOKEN}, number, NULL)))"
    removed_lines_expr = f"nvl2(doc_id, array_except({non_blank_lines_expr}, coalesce(originals, array())), NULL)"
    deduplicated_text_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed_lines), n -> lines[n]), '\n')"
    return (
        wrap_in_struct(docs_df)
        .join(unique_lines_df, "doc_id", "left")
        .withColumn("lines", split("row.text", "\n"))
        .selectExpr("*", f"coalesce({removed_lines_expr}, array()) AS removed_lines")
        .selectExpr(
            "row",
            f"if(size(removed_lines) = 0, row.text, {deduplicated_text_expr}) AS text",
            "removed_lines",
        )
    )
