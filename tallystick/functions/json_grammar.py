"""Fallback parser for JSON objects that exceed Spark's limits on nesting depth or key length.

The parser folds over the tokens and tracks the expected symbols on a stack, stored as a string with one
character per open bracket. It has no size limits but is slow, so it is used only for such inputs.
"""

SCALAR = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|null|true|false|NaN|-?Infinity"

# Spark's parser is guaranteed to accept valid JSON within these limits.
SAFE_DEPTH = 900
_SAFE_NAME_LENGTH = 40_000

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

# Parse table: top-of-stack symbol -> next token type (s: string, v: scalar) -> replacement symbols.
_GRAMMAR = {
    "T": {"{": "O"},  # start symbol
    "O": {"}": "", "s": ":VM"},  # first object member
    "M": {"}": "", ",": "s:VM"},  # remaining object members
    "A": {"]": "", "s": "E", "v": "E", "{": "OE", "[": "AE"},  # first array element
    "E": {"]": "", ",": "VE"},  # remaining array elements
    "V": {"s": "", "v": "", "{": "O", "[": "A"},  # any value
    "s": {"s": ""},
    ":": {":": ""},
}


def exceeds_parser_limits(text: str) -> str:
    """Build a SQL predicate for whether the bracket count or key length of ``text`` may exceed Spark's parser limits."""
    keys_sql = rf"""regexp_extract_all({text}, r'(?s)("(?:[^"\\]++|\\.)*+")\s*+:|"(?:[^"\\]++|\\.)*+"?')"""
    return rf"""(octet_length({text}) > {SAFE_DEPTH} AND (regexp_count({text}, r'[\[{{]') > {SAFE_DEPTH}
        OR exists({keys_sql}, name -> octet_length(name) > {_SAFE_NAME_LENGTH})))"""


def top_level_members(text: str) -> str:
    """Build SQL for an array of top-level ``key``/``value`` structs in reverse order; null if not a JSON object.

    A string is represented as a double quote followed by its unescaped text, and an array or object as its bracket.
    """
    rules_sql = ", ".join(
        f"'{symbol}{token_type}', '{production}'"
        for symbol, rules in _GRAMMAR.items()
        for token_type, production in rules.items()
    )
    token_type_sql = """CASE WHEN token RLIKE '(?s)^".' THEN 's' WHEN token RLIKE '..|[0-9]' THEN 'v'
        ELSE translate(token, 'sv', '??') END"""
    step_sql = f"""(state, token) -> struct(
        concat(map({rules_sql})[concat(left(state.stack, 1), {token_type_sql})], string(substring(binary(state.stack), 2))) AS stack,
        if(token = ':', state.name, token) AS name,
        if(state.stack = 'VM', array_prepend(state.found, array(state.name, token)), state.found) AS found)"""
    members_sql = rf"""aggregate(
        regexp_extract_all(try_validate_utf8({text}), r'{_STRING}|{SCALAR}|[^ \t\n\r]', 0),
        struct('T' AS stack, '' AS name, cast(array() AS array<array<string>>) AS found),
        {step_sql},
        state -> if(state.stack = '', state.found, NULL))"""
    unescape_sql = """if(startswith(raw, '"'), '"' || get_json_object('[' || raw || ']', '$[0]'), raw)"""
    pairs_sql = (
        f"transform({members_sql}, pair -> transform(pair, raw -> {unescape_sql}))"
    )
    return f"transform({pairs_sql}, pair -> struct(pair[0] AS key, pair[1] AS value))"
