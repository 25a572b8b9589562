"""Canonical JSON: the byte-exact payload serialization used to compute ledger hashes.

The canonical form is ASCII-only, with no whitespace, keys sorted by code point at every depth, and the
shortest representation of every double. Spark's ``to_json`` differs in exponents (``1.0E7``), NaN and
escapes. Nearly all payloads are flat objects whose values are already canonical, so a JVM fast path only
sorts their members. The rest fall back to an Arrow UDF that reserializes them with Python's ``json`` module.
"""

import json
import sys
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    expr,
    lit,
    sha2,
    to_json,
    when,
)
from pyspark.sql.types import StringType

_LAYOUT = {"sort_keys": True, "separators": (",", ":"), "check_circular": False}

# Patterns for literals that are already canonical. A decimal of up to 15 digits is its double's shortest form.
# Keys are limited to characters above the double quote, so sorting whole members is the same as sorting by key.
_NAME = r'"[#-\[\]-~]*+"'
_STRING = r'"(?:[\]-~#-\[ !]++|\\["\\bfnrt]|\\u(?!00[0-7])[0-9a-f]{4})*+"'
_DECIMAL = r"-?(?![\d.]{17})(?:[1-9]\d*+\.|0\.(?!0000))(?:\d*[1-9]|0)"
_VALUE = rf"{_STRING}|{_DECIMAL}|0|-?[1-9]\d*+|null|true|false|NaN|-?Infinity"
_NEXT_MEMBER = (
    rf"(?s)\G(?:(?:\A\{{|(?!\A), ?)({_NAME}:) ?({_VALUE})(?:(?=,)|\}}\z)|.++)"
)


def _canonicalize_flat_object(text: str) -> str:
    """Build SQL for a one-element array: the canonical form of a flat object of canonical values, else null.

    A single regex pass puts each member on its own line. Unmatched input becomes an empty line, which
    collides with the trailing empty line, so the duplicate-key check rejects it too.
    """
    lines_sql = f"sort_array(split(regexp_replace(nullif({text}, ''), r'{_NEXT_MEMBER}', '$1$2\n'), '\n'))"
    keys_sql = """transform(lines, line -> substring_index(line, '"', 2))"""
    object_sql = "concat('{', array_join(slice(lines, 2, size(lines)), ','), '}')"
    return f"transform(array({lines_sql}), lines -> if(size(array_distinct({keys_sql})) = size(lines), {object_sql}, NULL))"


def _rewritten_by_python(text: Column) -> Column:
    # Nested functions are pickled by value, so executors do not need to import this package.
    def canonicalize_batch(texts: pa.Array) -> pa.Array:
        sys.set_int_max_str_digits(0)
        decode = json.JSONDecoder().decode
        encode = json.JSONEncoder(**_LAYOUT).encode

        def canonicalize_deeply_nested(payload: str) -> str:
            """Canonicalize JSON of any depth with the pure-Python scanner, which recurses on the heap, not the C stack."""
            decoder = json.JSONDecoder()
            original_limit = sys.getrecursionlimit()
            decoder.scan_once = json.scanner.py_make_scanner(decoder)
            sys.setrecursionlimit(min(original_limit + 2 * len(payload), 2**31 - 1))
            try:
                stack, chunks = [("", decoder.decode(payload))], []
            finally:
                sys.setrecursionlimit(original_limit)
            while stack:
                match stack.pop():
                    case (prefix, dict(members)):
                        brackets, children = "{}", [
                            (f"{encode(name)}:", members[name])
                            for name in sorted(members)
                        ]
                    case (prefix, list(elements)):
                        brackets, children = "[]", [
                            ("", element) for element in elements
                        ]
                    case (prefix, *scalar):
                        chunks += [prefix, *map(encode, scalar)]
                        continue
                chunks += [prefix, brackets[0]]
                children[1:] = [
                    (f",{child_prefix}", value) for child_prefix, value in children[1:]
                ]
                stack += [(brackets[1],), *reversed(children)]
            return "".join(chunks)

        def canonicalize(payload: bytes | None) -> str | None:
            try:
                try:
                    return encode(decode(payload.decode())) if payload else None
                except RecursionError:
                    return canonicalize_deeply_nested(payload.decode())
            except ValueError:
                return None

        return pa.array(
            map(canonicalize, texts.cast(pa.large_binary()).to_pylist()), pa.string()
        )

    return arrow_udf(canonicalize_batch, StringType())(text)


def with_canonical_json(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name`` with the canonical JSON of the SQL expression ``text``, or null if it is invalid JSON."""
    # Use a generator so the optimizer cannot inline and re-evaluate the expression at every reference.
    fast_path_df = rows.selectExpr(
        "*", f"explode_outer({_canonicalize_flat_object(text)}) AS _sorted"
    )
    fallback_input = expr(f"if(_sorted IS NULL, {text}, NULL)")
    return fast_path_df.withColumn(
        name, coalesce("_sorted", _rewritten_by_python(fallback_input))
    ).drop("_sorted")


def canonical_record(column_types: Mapping[str, str]) -> Column:
    """Serialize string, bigint and double columns as a canonical JSON object, omitting nulls.

    ``to_json`` is already canonical for printable ASCII and for doubles from 0.001 to below 1e7.
    Only rows with other values are serialized by the Python UDF; it receives null for the rest.
    """

    def serialize_batch(records: pa.Array) -> pa.Array:
        encode = json.JSONEncoder(**_LAYOUT).encode
        json_strings = (
            record
            and encode(
                {name: value for name, value in record.items() if value is not None}
            )
            for record in records.to_pylist()
        )
        return pa.array(json_strings, pa.string())

    string_columns = ", ".join(
        name for name, data_type in column_types.items() if data_type == "string"
    )
    fallback_conditions = (
        [f"concat_ws('', {string_columns}) RLIKE '[^ -~]'"] if string_columns else []
    )
    fallback_conditions += [
        f"abs({name}) < 1e-3 OR abs({name}) >= 1e7"
        for name in column_types
        if column_types[name] == "double"
    ]
    # Python cannot decode invalid UTF-8, so substitute replacement characters for those bytes.
    field_exprs = (
        f"make_valid_utf8({n}) AS {n}" if column_types[n] == "string" else n
        for n in sorted(column_types)
    )
    record = expr(f"struct({', '.join(field_exprs)})")
    fallback_json = arrow_udf(serialize_batch, StringType())(
        when(expr(" OR ".join(fallback_conditions) or "false"), record)
    )
    return coalesce(fallback_json, to_json(record, {"ignoreNullFields": "true"}))


def entry_hash(previous_hash: Column | str, canonical_payload: Column | str) -> Column:
    """Compute a ledger entry's hash: SHA-256 of the previous hash, if any, concatenated with the payload."""
    return sha2(concat(coalesce(previous_hash, lit("")), canonical_payload), 256)
