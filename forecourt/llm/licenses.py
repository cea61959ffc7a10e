"""Fuzzy detection of license notices in text, tolerant of typos, OCR errors and line breaks.

A pattern that allows k edits is split into k + 1 *seeds*. Each edit affects at most one, so every match contains at
least one seed exactly. A single Aho-Corasick pass finds the seeds of all notices. Only the few words around each hit
are verified by fuzzy matching, which gives the same result as trying every word sequence. No shuffle is needed.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.frames import unpack_row, pack_row
from forecourt.runtime import ship_package

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_WORD_PATTERN = re.compile("[^ ]+")
_FINDING_TYPE = pa.struct(
    {
        "label": pa.string(),
        "wording": pa.string(),
        **dict.fromkeys(["word", "start", "end", "edits"], pa.int64()),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(_FINDING_TYPE)}
)


@dataclass(frozen=True)
class Notice:
    """A pattern that assigns ``label`` to whole-word sequences within Levenshtein distance ``edits`` of ``wording``.

    If set, ``keyword`` must match one of the words exactly, since one edit can turn a short name into another word.
    """

    label: str
    wording: str
    edits: int = 0
    keyword: str | None = None

    def __post_init__(self):
        if (
            b" ".join(
                self.wording.encode().translate(_NORMALIZATION_TABLE).split()
            ).decode()
            != self.wording
        ):
            raise ValueError(
                f"{self.wording!r} is not lower-case words with single spaces between"
            )
        if not 0 <= 2 * self.edits < len(self.wording):
            raise ValueError(f"{self.wording!r} is too short for {self.edits} edits")

    def seeds(self) -> list[tuple[int, str]]:
        """Split the wording into ``edits + 1`` seeds and return them as ``(offset, seed)`` pairs."""
        bounds = [
            len(self.wording) * i // (self.edits + 1) for i in range(self.edits + 2)
        ]
        return [(start, self.wording[start:end]) for start, end in pairwise(bounds)]


# Names of the three most common licenses.
BASE_NOTICES = (
    Notice("mit", "mit license", 1, "mit"),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
)
# Adds more license names and the opening phrases of well-known license texts.
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("gpl", "gnu gpl"),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("bsd", "bsd license", 1, "bsd"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("isc", "isc license", 1, "isc"),
    Notice("mpl", "mozilla public license", 3),
    Notice("epl", "eclipse public license", 3),
    Notice("cc", "creative commons attribution", 3),
    Notice("cc", "licensed under cc by", 2, "cc"),
    Notice("cc-nc", "attribution noncommercial", 3),
    Notice("cc-nc", "cc by nc"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("rights-reserved", "all rights reserved", 2),
)


class _Match(NamedTuple):
    """A matched span. The field order makes the best match sort first."""

    edits: int
    start: int
    end: int


@lru_cache(maxsize=1 << 14)
def _fewest_edits(notice: Notice, words: str) -> int | None:
    if notice.keyword and notice.keyword not in words.split(" "):
        return None
    distance, max_edits = None, notice.edits
    while max_edits >= 0 and (
        match := regex.fullmatch(
            f"(?:{regex.escape(notice.wording)}){{e<={max_edits}}}", words
        )
    ):
        distance = sum(match.fuzzy_counts)
        max_edits = distance - 1
    return distance


def _verified(notice: Notice, text: str, expected_start: int) -> Iterator[_Match]:
    """Yield the matches around a seed hit, where ``expected_start`` is the offset an exact match would start at."""

    def offsets_near(offset: int) -> range:
        return range(
            max(offset - notice.edits, 0), min(offset + notice.edits, len(text)) + 1
        )

    ends = [
        end
        for end in offsets_near(expected_start + len(notice.wording))
        if end == len(text) or text[end] == " "
    ]
    for start in offsets_near(expected_start):
        if start == 0 or text[start - 1] == " ":
            for end in ends:
                if (edits := _fewest_edits(notice, text[start:end])) is not None:
                    yield _Match(edits, start, end)


def _best_non_overlapping(matches: set[_Match]) -> Iterator[_Match]:
    """Yield non-overlapping matches, preferring the fewest edits, then the earliest start, then the shortest span."""
    covered = set()
    for match in sorted(matches):
        if covered.isdisjoint(span := range(match.start, match.end)):
            covered.update(span)
            yield match


class NoticeFinder:
    """Searches a text for multiple ``notices`` in a single pass."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._seeds = ahocorasick.Automaton()
        postings = defaultdict(list)
        for index, notice in enumerate(notices):
            for offset, seed in notice.seeds():
                postings[seed].append((index, offset + len(seed) - 1))
                self._seeds.add_word(seed, postings[seed])
        self._seeds.make_automaton()

    def _matches(self, text: str) -> list[tuple[int, int, _Match]]:
        """Return sorted ``(start, notice index, match)`` tuples for normalized, single-spaced ``text``."""
        candidates = {
            (index, end - offset)
            for end, postings in self._seeds.iter(text)
            for index, offset in postings
        }
        matches = defaultdict(set)
        for index, expected_start in candidates:
            matches[index].update(_verified(self._notices[index], text, expected_start))
        return sorted(
            (match.start, index, match)
            for index in matches
            for match in _best_non_overlapping(matches[index])
        )

    def scan(self, content: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and the findings that ``scan_licenses`` reports as ``notices``."""
        normalized = content.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        text = b" ".join(words).decode(errors="replace")
        matches = self._matches(text)
        findings = []
        first_word = 0
        cursor = 0
        spans = (
            [
                word.span()
                for word in _WORD_PATTERN.finditer(normalized.decode(errors="replace"))
            ]
            if matches
            else []
        )
        for start, index, match in matches:
            first_word = first_word + text.count(" ", cursor, start)
            cursor = start
            notice = self._notices[index]
            last_word = first_word + text.count(" ", start, match.end)
            findings.append(
                (
                    notice.label,
                    notice.wording,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                    match.edits,
                )
            )
        return len(words), findings


def distinct_labels(notices: Column) -> Column:
    """Return the sorted, distinct labels in an array of matched notices."""
    return array_sort(array_distinct(notices["label"]))


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words``, the matched ``notices``, their ``labels``, and ``score``, the best match's similarity in [0, 1].

    Words are split on non-alphanumeric ASCII characters, and only A to Z are lowercased. Each match has a ``label``, a
    ``wording``, the zero-based index of its first ``word``, ``start`` and ``end`` offsets in code points, and a number
    of ``edits``. Matches are ordered by position, then by their order in the ``notices`` argument. Different notices
    may overlap. Overlapping matches of one notice are resolved by fewest edits, then earliest start, then shortest span.

    Every row is returned and scanned independently on its full text, regardless of its id or any duplicates. Null and
    empty texts have no words, no notices and score 0. Input columns pass through unless an output column replaces them.
    """
    if not notices:
        raise ValueError("there is no notice to search for")
    ship_package(docs.sparkSession)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(notices)
        for texts in batches:
            yield pa.array(
                [
                    finder.scan(text.as_py() or b"")
                    for text in texts.cast(pa.large_binary())
                ],
                _SCAN_RESULT_TYPE,
            )

    findings = col("scanned.notices")
    similarities = transform(
        findings, lambda notice: 1 - notice["edits"] / length(notice["wording"])
    )
    return unpack_row(
        docs.select(pack_row(), scan("text").alias("scanned")),
        n_words=col("scanned.n_words"),
        notices=findings,
        labels=distinct_labels(findings),
        score=coalesce(array_max(similarities), lit(0.0)),
    )
