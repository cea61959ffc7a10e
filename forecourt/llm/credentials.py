"""Secret scanning that links related credential parts by proximity.

A username, short password or server address is a likely false positive alone, but together they form a usable
login. *Strong* patterns are always reported. A *weak* match is reported only if a complementary part occurs
nearby in the same scope, as determined by an interval join on the match positions. The text is read once and
never shuffled, and secret values never leave the task that detected them.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from forecourt.llm.batches import iter_chunks, to_string_array
from forecourt.llm.frames import document_key
from forecourt.runtime import materialize, ship_package

# A bare token counts as a secret only near an identifier: near an endpoint it may well be a session ID or file name.
IDENTIFIER = "identifier"
SECRET = "secret"
BARE_TOKEN = "bare token"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Detects one ``kind`` of credential part: the last group of ``pattern``, with minimum length ``shortest``.

    ``cue`` is a prefilter regex without lookarounds that must match every text containing such a part. Arrow
    evaluates it over a whole batch in linear time, so ``pattern`` runs on few texts. ``needs`` lists the roles
    of which one must occur nearby; if it is nonempty, the detector is weak.
    """

    kind: str
    role: str
    pattern: str
    cue: str = ""
    shortest: int = 1
    needs: tuple[str, ...] = ()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start offset of each full match, followed by the start and end offsets of its part."""
        pattern = re.compile(self.pattern, re.ASCII)
        offsets = (
            (match.start(), *match.span(pattern.groups))
            for match in pattern.finditer(text)
        )
        return (
            (match_start, start, end)
            for match_start, start, end in offsets
            if end - start >= self.shortest
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each part."""
        return ((start, end) for _, start, end in self.matches(text))


def _assignment_patterns(
    key_pattern: str, value_pattern: str = "[A-Za-z0-9+/_.=-]+"
) -> tuple[str, str]:
    """Return the full regex and the prefilter regex for a key-value assignment."""
    prefilter = f"""(?i:{key_pattern})["']? *[:=]"""
    return f"""{prefilter} *["']?({value_pattern})""", prefilter


_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_MIXED_TOKEN_LOOKAHEADS = "".join(
    f"(?={_TOKEN_CHARACTER}*?{char_class})"
    for char_class in ["[0-9]", "[a-z]", "[A-Z]"]
)
_URL_WITH_LOGIN = "://[^ /]*@"

# Default credential detectors. Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        *_assignment_patterns("password|passwd|secret|token|api_?key"),
        shortest=6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]+", "AKIA", shortest=20),
    Detector("hex", SECRET, "[0-9a-f]{24,}", "[0-9a-f]{24}"),
    Detector(
        "account",
        IDENTIFIER,
        *_assignment_patterns(
            "user(?:_?name|_?id)?|login|(?:client|app|key)_?id|account(?:_?s?id)?",
            "[A-Za-z0-9@_.-]+",
        ),
        needs=(SECRET, BARE_TOKEN),
    ),
    Detector(
        "session_access",
        IDENTIFIER,
        "ASIA[A-Z0-9]+",
        "ASIA",
        shortest=20,
        needs=(SECRET, BARE_TOKEN),
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        r"://([^\s/:@]++)(?=:[^\s/@]++@)",
        _URL_WITH_LOGIN,
        needs=(SECRET,),
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[^\s/:@]*+:([^\s/@]++)@",
        _URL_WITH_LOGIN,
        needs=(ENDPOINT,),
    ),
    Detector(
        "weak_assign",
        SECRET,
        *_assignment_patterns(
            "pass(?:word|wd|phrase)?|pwd|secret|(?:access|private|secret)_?key|auth",
            r"""[^\s"',;]+""",
        ),
        shortest=3,
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "random_token",
        BARE_TOKEN,
        f"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}{{20}}){_MIXED_TOKEN_LOOKAHEADS}{_TOKEN_CHARACTER}+=*",
        f"{_TOKEN_CHARACTER}{{20}}",
        needs=(IDENTIFIER,),
    ),
    Detector(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]*+@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
        "://",
        needs=(SECRET,),
    ),
    Detector(
        "server",
        ENDPOINT,
        *_assignment_patterns(
            "host(?:name)?|server|endpoint", "[A-Za-z0-9.-]++(?!://)(?::[0-9]+)?"
        ),
        needs=(SECRET,),
    ),
)

# A scope ends at a blank line, before a "[section]" header or before a "---" separator.
_SCOPE_END = re.compile(r"\n(?=[ \t\r]*+\n|\[[\w .-]++\]\r?\n|---)")
_PART_TYPE = pa.struct(
    {name: pa.int32() for name in ["start", "detector", "end", "scope", "match_start"]}
)


def _parts(text: str, detectors: Mapping[int, Detector]) -> list[tuple]:
    matches = [
        (index, *match)
        for index, detector in detectors.items()
        for match in detector.matches(text)
    ]
    scope_ends = (
        [match.start() for match in _SCOPE_END.finditer(text)] if matches else []
    )
    return [
        (start, index, end, bisect_right(scope_ends, start), match_start)
        for index, match_start, start, end in matches
    ]


def _detect_parts(texts: pa.Array, detectors: Sequence[Detector]) -> pa.Array:
    texts, parts = texts.fill_null(""), [()] * len(texts)
    prefilter_mask = np.column_stack(
        [pc.match_substring_regex(texts, detector.cue) for detector in detectors]
    )
    candidate_rows = np.flatnonzero(prefilter_mask.any(axis=1))
    for row, text in zip(candidate_rows, to_string_array(texts.take(candidate_rows))):
        parts[row] = _parts(
            text,
            {
                index: detectors[index]
                for index in np.flatnonzero(prefilter_mask[row]).tolist()
            },
        )
    return pa.array(parts, pa.list_(_PART_TYPE))


def _lookup_by_detector(detector_index: Column, values: Sequence) -> Column:
    return array(*map(lit, values))[detector_index]


def _bins(start: Column, end: Column, bin_width: int) -> Column:
    return explode(sequence(floor(start / bin_width), floor(end / bin_width))).alias(
        "bin"
    )


def _filter_linked_parts(
    parts_df: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return the weak parts that are within ``reach`` characters of a part with a required role.

    Positions are bucketed into bins of width ``reach``, and parts with the same role and bin are merged into one
    interval. This is safe because anything between two of them is within ``reach`` of one. It limits the join
    fan-out to a few rows per part, even in a dump of a million logins.
    """
    start = col("start")
    end = col("end")
    detector_index = col("detector")
    role = _lookup_by_detector(detector_index, [d.role for d in detectors]).alias(
        "role"
    )
    binned_df = parts_df.select(
        "doc", "scope", role, start, end, _bins(start, end, reach)
    )
    intervals_df = binned_df.groupBy("doc", "scope", "role", "bin").agg(
        F.min(start).alias("low"), F.max(end).alias("high")
    )
    required_role = explode(
        _lookup_by_detector(detector_index, [list(d.needs) for d in detectors]).cast(
            "array<string>"
        )
    )
    probes_df = parts_df.withColumn("role", required_role).select(
        "*", _bins(start - reach, end + reach, reach)
    )
    is_nearby = (col("low") - end <= reach) & (start - col("high") <= reach)
    return probes_df.join(intervals_df, ["doc", "scope", "role", "bin"]).filter(
        is_nearby
    )


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with fields ``kind``, ``start``, ``end`` and ``strong``.

    Offsets are in code points, and ``end`` is exclusive. Matches are leftmost and non-overlapping within a
    kind, and are sorted by start offset, then by the order of ``detectors``. A weak part with the same span as
    a strong one is dropped. The span covers only the value; ``match_start`` is the start of the full match, such
    as the key in an assignment.

    Null and empty texts have no findings. Every input row is returned and evaluated on its own full text, even
    if its ID is null or duplicated. Other columns are dropped, and empty input produces empty output.
    """
    if reach < 1:
        raise ValueError("the reach is at least one character")
    ship_package(docs.sparkSession)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "parts", _detect_parts(chunk["text"], detectors)
            )

    texts_df = docs.select(col("doc_id").cast("long"), document_key(), "text")
    parts_type = "array<struct<start: int, detector: int, end: int, scope: int, match_start: int>>"
    schema = (
        texts_df.drop("text").withColumn("parts", lit(None).cast(parts_type)).schema
    )
    scanned_df = materialize(texts_df.mapInArrow(scan_batches, schema))
    parts_df = scanned_df.select("doc", inline("parts"))

    def is_strong(detector_index: Column) -> Column:
        return _lookup_by_detector(detector_index, [not d.needs for d in detectors])

    def to_finding(part: Column) -> Column:
        kind = _lookup_by_detector(part["detector"], [d.kind for d in detectors])
        span = [part[name].alias(name) for name in ("start", "end")]
        match_start = part["match_start"].alias("match_start")
        return struct(
            kind.alias("kind"),
            *span,
            is_strong(part["detector"]).alias("strong"),
            match_start,
        )

    strong_df = parts_df.filter(is_strong(col("detector")))
    weak_df = _filter_linked_parts(parts_df, detectors, reach).join(
        strong_df, ["doc", "start", "end"], "left_anti"
    )
    reported_df = strong_df.unionByName(weak_df.select(*strong_df.columns))
    sorted_parts = sort_array(
        collect_set(struct("start", "detector", "end", "match_start"))
    )
    findings_df = reported_df.groupBy("doc").agg(
        transform(sorted_parts, to_finding).alias("findings")
    )
    return scanned_df.join(findings_df, "doc", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )
