"""General text expressions: whitespace trimming, number parsing and multi-pattern search."""

import json
import re
from collections.abc import Iterable, Mapping
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    contains,
    from_json,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    trim,
    when,
)

# Characters with the Unicode White_Space property. By default, Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A([+-]?[0-9]+)(?:\.[0-9]+)?\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return trim(text, lit(WHITE_SPACE))


def strip_start(text: Column) -> Column:
    """Remove leading whitespace."""
    return ltrim(text, lit(WHITE_SPACE))


def strip_end(text: Column) -> Column:
    """Remove trailing whitespace."""
    return rtrim(text, lit(WHITE_SPACE))


def strip_footnotes(text: Column, footnote_pattern: str) -> Column:
    """Remove trailing whitespace from a table cell, then all matches of ``footnote_pattern``."""
    return regexp_replace(strip_end(text), footnote_pattern, "")


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with the matching column from ``values``."""
    parts = re.split(rf"\{{({'|'.join(values)})\}}", template)
    return concat(
        *[values[part] if index % 2 else lit(part) for index, part in enumerate(parts)]
    )


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match of ``pattern``; null rather than an empty string if nothing matches."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def to_decimal(text: Column) -> Column:
    """Parse a plain decimal number as a double. Anything else, such as ``85,000`` or ``1e5``, is null."""
    return regexp_extract_or_null(strip(text), _DECIMAL_PATTERN, 0).cast("double")


def to_integer(text: Column, kind: str = "int") -> Column:
    """Parse a plain decimal number, truncating toward zero; null if it is malformed or overflows type ``kind``."""
    return regexp_extract_or_null(strip(text), _DECIMAL_PATTERN).try_cast(kind)


def lookup_first_phrase(text: Column, phrases: Mapping[str, str]) -> Column:
    """Return the value of the first key in ``phrases``, in mapping order, that occurs anywhere in ``text``."""
    # An array literal keeps the generated code small. With one CASE per phrase, the cleaning code exceeds
    # the JVM's method size limit for compilation.
    lookup_table = nested_literal(list(phrases.items()), "array<array<string>>")
    value = get(F.filter(lookup_table, lambda entry: contains(text, get(entry, 0))), 0)[
        1
    ]
    prefix = commonprefix(list(phrases))
    return when(text.contains(prefix), value) if prefix else value


def build_trie_regex(words: Iterable[str]) -> str:
    """Build a regex that matches the longest of ``words`` starting at a given position.

    Common prefixes are factored out, so a search costs about the same for a thousand words as for ten.
    """
    sorted_words = sorted(set(words))
    if len(sorted_words) < 2:
        return re.escape(sorted_words[0]) if sorted_words else "(?!)"
    branches = [
        re.escape(first_char) + build_trie_regex(word[1:] for word in group)
        for first_char, group in groupby(
            filter(None, sorted_words), key=lambda word: word[0]
        )
    ]
    if not sorted_words[0]:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def find_occurrences(text: Column, words: Iterable[str], after: str = "") -> Column:
    """Return the longest of ``words`` at each matching position in ``text``. Matches may overlap.

    Only positions immediately following the literal ``after`` are considered.
    """
    return regexp_extract_all(
        text, lit(f"{re.escape(after)}(?=({build_trie_regex(words)}))")
    )


def nested_literal(value: list | dict, kind: str) -> Column:
    """Build an array or map literal of type ``kind`` in a single call, regardless of the number of entries."""
    return from_json(lit(json.dumps(value)), kind)
