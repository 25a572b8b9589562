"""Column expressions for word splitting, URL parsing and HTML markup."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
)

# Only ASCII whitespace separates words. Python's ``bytes.split()`` splits on exactly the same characters.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
_DECLARED_LANGUAGE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([\w-]+)"""


def readable(text: Column | str) -> Column:
    """Sanitize text for Python UDFs: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def words(text: Column | str) -> Column:
    """Split text into an ordered array of words, without normalizing them."""
    # Replacing separators and splitting on one literal character is over twice as fast as a regex split.
    for separator in "\t\n\v\f\r":
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(text, " "), "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def strip_markup(html: Column | str) -> Column:
    """Replace each tag, script, style and character reference with a space. Boilerplate such as menus is kept."""
    return regexp_replace(html, _MARKUP, " ")


def declared_language(html: Column | str) -> Column:
    """Extract the ``lang`` attribute of a page's ``html`` element; empty if it is missing."""
    return regexp_extract(html, _DECLARED_LANGUAGE, 1)
