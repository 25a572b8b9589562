"""Strict parsing of JSON messages, entirely in the JVM.

Validation must distinguish a missing member from a null one, and the string ``"5"`` from the number ``5``.
``from_json`` loses both distinctions, and the variant functions reject ``NaN`` and duplicate keys. Each
requested member is therefore extracted as a *token*, whose first character identifies its JSON type:

    missing          SQL null
    a string         a double quote, then the unescaped text
    anything else    the raw value, possibly followed by a double quote

Nearly all messages are flat objects of simple values, which a single regex match validates and tokenizes.
Other inputs fall back to Spark's JSON parser, which is about three times more expensive, or to
``json_grammar`` if they might exceed that parser's limits.
"""

import string
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace, try_validate_utf8

from tallystick.functions.json_grammar import (
    SAFE_DEPTH,
    SCALAR,
    exceeds_parser_limits,
    top_level_members,
)
from tallystick.functions.times import event_time

# Characters used in ids, codes and timestamps. Java regex matches an explicit list faster than a set of ranges.
_PLAIN_TEXT = f"[{string.ascii_letters}{string.digits} _.:+/@-]*"

# Accepted formats for numbers encoded as strings. Underscores are allowed as digit separators.
_PADDING = r"\p{IsWhite_Space}*+"
_DIGITS = r"\d++(?:_\d++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_INTEGER_TEXT = rf'\A"{_PADDING}([+-]?{_DIGITS})(?:\.0++)?{_PADDING}\z'
_NUMBER_TEXT = rf'(?i)\A"{_PADDING}(?:[+-](?=nan))?(nan|[+-]?(?:{_DECIMAL}|infinity|inf)){_PADDING}\z'


def _extract_flat_tokens(text: str, names: Sequence[str]) -> str:
    """Build SQL for an array: ``{`` if ``text`` is a flat object of simple values, then each name's token or ``''``.

    A capture group retains its last match, so the last occurrence of a duplicate key takes precedence.
    """
    value_pattern = rf'"{_PLAIN_TEXT}(?=")|(?:{SCALAR})(?!")'
    capture_pattern = "".join(f'{name}": ?({value_pattern})|' for name in names)
    member_pattern = rf'"(?:{capture_pattern}{_PLAIN_TEXT}": ?(?:{value_pattern}))"?+(?:, ?(?=")|(?=\}}))'
    pattern = rf"(?s)\A(?:(\{{)(?:{member_pattern})++\}}\z|.*+)"
    replacement = "\n".join(f"${group}" for group in range(1, len(names) + 2))
    return f"split(regexp_replace({text}, r'{pattern}', '{replacement}'), '\n')"


def _parse_tokens(text: str, object_type: str) -> str:
    """Build SQL that parses ``text`` into a struct or map of tokens, keys included; null if not a JSON object.

    Every string and scalar is first rewritten as a JSON string containing its token. Spark's parser
    ignores trailing content after the first value, so a sentinel member is appended, which is reached only
    if there is no such content. A message cannot forge the sentinel, because all its keys become tokens.
    """
    literal_pattern = rf'(?s)"((?:[^"\\]++|\\.)*+)"?|({SCALAR})(?!\s*+:)'
    tokens_sql = rf"""regexp_replace(try_validate_utf8({text}), r'{literal_pattern}', r'"$2\\"$1"')"""
    wrapped_sql = f"""concat('{{"items":[', {tokens_sql}, ',{{"closed":"yes"}}]}}')"""
    options_sql = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'maxNestingDepth', '{SAFE_DEPTH + 2}', 'maxStringLen', '{2**31 - 1}', 'columnNameOfCorruptRecord', 'broken')"""
    return f"""transform(
        array(from_json({wrapped_sql}, 'items array<{object_type}>, broken string', {options_sql})),
        frame -> CASE WHEN frame.broken IS NULL AND size(frame.items) = 2
                           AND get(frame.items, 1).closed = 'yes' THEN frame.items[0] END)[0]"""


def with_json_members(df: DataFrame, text: str, names: Iterable[str]) -> DataFrame:
    """Parse the named members of the JSON column ``text`` into a ``doc`` column, to be read with ``member``.

    ``doc`` is null if the text is not a JSON object. It is produced by a generator, which prevents the
    optimizer from inlining the parse into every filter that references a member.
    """
    names = list(dict.fromkeys(names))
    flat_fields_sql = ", ".join(
        f"""nullif(flat[{index}], '') AS `"{name}`"""
        for index, name in enumerate(names, 1)
    )
    fields_ddl = "".join(f'`"{name}`: string, ' for name in names)
    keys_sql = ", ".join(f"""'"{name}'""" for name in names)
    fallback_sql = f"""transform(array({top_level_members(text)}), found -> array_prepend(
        transform(array({keys_sql}), key -> get(found.value, int(array_position(found.key, key)) - 1)),
        if(found IS NULL, '', '{{')))[0]"""
    tokens_sql = f"if({exceeds_parser_limits(text)}, {fallback_sql}, {_extract_flat_tokens(text, names)})"
    doc_sql = f"""transform(array({tokens_sql}), flat -> if(flat[0] = '{{',
        struct({flat_fields_sql}, string(NULL) AS closed), {_parse_tokens(text, f"struct<{fields_ddl}closed: string>")}))"""
    return df.selectExpr("*", f"explode_outer({doc_sql}) AS doc")


def normalize_json_values(text: str) -> Column:
    """Normalize JSON text by emptying simple strings and truncating numbers to one digit.

    Member names, types and JSON validity are preserved, and most messages of the same type normalize
    to the same string. Schema analysis can therefore run once per distinct structure.
    """
    value_pattern = rf'("){_PLAIN_TEXT}(")|-?(?!0\d)(\d)\d*(?:\.\d+)?|(null|true|false)'
    pattern = rf'\G([{{,] ?"{_PLAIN_TEXT}": ?)(?:{value_pattern})(?=[,}}])'
    return regexp_replace(try_validate_utf8(text), pattern, "$1$2$3$4$5")


def with_member_types(df: DataFrame, text: str) -> DataFrame:
    """Add ``member_types``: the name and JSON type of every top-level member, or null for a non-object."""
    native_entries_sql = (
        f"reverse(map_entries({_parse_tokens(text, 'map<string, string>')}))"
    )
    entries_sql = f"if({exceeds_parser_limits(text)}, {top_level_members(text)}, {native_entries_sql})"
    deduped_entries_sql = """if(size(array_distinct(member_types.key)) = size(member_types), member_types,
        filter(member_types, (m, place) -> array_position(member_types.key, m.key) = place + 1))"""
    json_type_sql = """CASE left(m.value, 1) WHEN '"' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean' WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number' END"""
    member_type_sql = (
        f"struct(substring(m.key, 2) AS member, {json_type_sql} AS json_type)"
    )
    parsed_df = df.selectExpr(
        "*", f"explode_outer(array({entries_sql})) AS member_types"
    )
    return parsed_df.withColumn(
        "member_types",
        expr(f"transform({deduped_entries_sql}, m -> {member_type_sql})"),
    )


def _as_string(token: str) -> str:
    return f"""CASE WHEN startswith({token}, '"') THEN string(substring(binary({token}), 2)) END"""


def _as_boolean(token: str) -> str:
    return f"CASE WHEN startswith({token}, 't') THEN true WHEN startswith({token}, 'f') THEN false END"


def _extract_numeric_text(token: str, pattern: str) -> str:
    """Build SQL that extracts a token's number as castable text. String tokens must match ``pattern``."""
    return f"""CASE left({token}, 1) WHEN '"' THEN replace(regexp_extract({token}, r'{pattern}'), '_')
        WHEN 't' THEN '1' WHEN 'f' THEN '0' ELSE substring_index({token}, '"', 1) END"""


def _as_bigint(token: str) -> str:
    double_sql = f"""try_cast(substring_index({token}, '"', 1) AS double)"""
    return rf"""CASE
        WHEN NOT {token} RLIKE r'\A-?\d+[.eE]' THEN try_cast({_extract_numeric_text(token, _INTEGER_TEXT)} AS bigint)
        WHEN {double_sql} % 1 = 0 AND abs({double_sql}) < power(2, 63) THEN try_cast({double_sql} AS bigint) END"""


def _as_double(token: str) -> str:
    return f"try_cast({_extract_numeric_text(token, _NUMBER_TEXT)} AS double)"


_CONVERTERS_BY_TYPE = {
    "string": _as_string,
    "boolean": _as_boolean,
    "bigint": _as_bigint,
    "double": _as_double,
}


def _member_token(name: str) -> str:
    return f'doc.`"{name}`'


def member(name: str, data_type: str = "string") -> Column:
    """Return a member of ``doc`` as the Spark type ``data_type``; null if it is missing, null or not convertible.

    Strings and booleans require an exact type match. Numbers are coerced: ``10.0``, ``"10"`` and
    ``true`` are valid integers, but ``10.5`` is not. Timestamps are parsed from event-time strings.
    """
    if data_type == "timestamp":
        return event_time(_as_string(_member_token(name)))
    return expr(_CONVERTERS_BY_TYPE[data_type](_member_token(name)))


def members(member_types: Mapping[str, str]) -> dict[str, Column]:
    """Return a ``member`` column for each name and type, for use with ``withColumns``."""
    return {name: member(name, data_type) for name, data_type in member_types.items()}


def is_absent(name: str) -> str:
    """Build a SQL predicate for whether the member is missing from ``doc``. JSON null does not count as missing."""
    return f"({_member_token(name)} IS NULL)"


def is_null(name: str) -> str:
    """Build a SQL predicate for whether the member is present and is JSON null."""
    return f"(startswith({_member_token(name)}, 'n') IS TRUE)"


def merge_json_objects(first: str, second: str) -> Column:
    """Merge the JSON objects in two columns, preserving their members verbatim.

    ``second`` must be compact JSON. Its members come last, so they take precedence for duplicate keys.
    """
    # Slice by byte offset, since slicing by character would require scanning the string.
    closing_brace_pos = (
        f"octet_length({first}) - octet_length(substring_index({first}, '}}', -1))"
    )
    prefix_sql = f"string(substring(binary({first}), 1, {closing_brace_pos} - 1))"
    return expr(rf"""CASE WHEN {first} RLIKE r'\A\s*+\{{\s*+\}}' THEN {second}
                  WHEN {second} = '{{}}' THEN {first}
                  ELSE concat({prefix_sql}, ',', substring({second}, 2)) END""")
