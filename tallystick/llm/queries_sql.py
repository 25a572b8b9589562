"""Straightforward DuckDB SQL reference implementations of some of the corpus queries."""

_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

_POSITIONS_SQL = "SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split"


def _ngram_windows_sql(length: int) -> str:
    return f"""
    SELECT doc_id, position, string_agg(word, ' ') OVER ahead AS phrase FROM positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {length}"""


QUALITY_BASE_COUNTS = rf"""
WITH split AS ({_WORDS_SQL}), positions AS ({_POSITIONS_SQL}), windows AS ({_ngram_windows_sql(3)}),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT position + range) AS covered FROM repeated, range(3) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)"""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1"""

DEDUPLICATED_PASSAGES = f"""
WITH split AS ({_WORDS_SQL}), positions AS ({_POSITIONS_SQL}), windows AS ({_ngram_windows_sql(13)}),
later AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, position + range AS position FROM later, range(13)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS kept_text
    FROM positions ANTI JOIN removed USING (doc_id, position) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""
