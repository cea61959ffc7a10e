"""Test secret scanning against a brute-force pairwise reference. All credentials in this file are fake."""

import hashlib
import random
import re

import pyarrow.compute as pc
import pytest

from forecourt.llm import queries
from forecourt.llm.credentials import DETECTORS, scan_secrets
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    assert_same_rows,
    read_sample_rows,
)

# Fake values in the formats of an access key id, its secret and a hexadecimal token.
ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM_TOKEN = "MadeUp0" * 5
HEX = "0123456789abcdef" * 2
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def summarize_high_confidence_matches(doc_id, text, *_):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [
        sum(span[2] == kind for span in spans) for kind in HIGH_CONFIDENCE_PATTERNS
    ]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def brute_force_credentials(text, max_distance):
    matches = [
        (start, end, detector)
        for detector in DETECTORS
        for start, end in detector.spans(text)
    ]
    high_confidence_spans = {
        (start, end) for start, end, detector in matches if not detector.needs
    }

    def has_supporting_match(start, end, required_roles):
        return any(
            other.role in required_roles
            and max(other_start - end, start - other_end) <= max_distance
            and not re.search(
                r"\n *\n", text[min(start, other_start) : max(start, other_start)]
            )
            for other_start, other_end, other in matches
        )

    return [
        (detector.kind, start, end)
        for start, end, detector in sorted(matches, key=lambda match: match[0])
        if not detector.needs
        or (
            (start, end) not in high_confidence_spans
            and has_supporting_match(start, end, detector.needs)
        )
    ]


def findings(spark, texts, **options):
    result = sorted(
        scan_secrets(
            add_conflicting_columns(create_documents_df(spark, enumerate(texts))),
            **options,
        ).collect()
    )
    return [
        [(finding.kind, finding.start, finding.end) for finding in row.findings]
        for row in result
    ]


def test_low_confidence_matches_require_supporting_match(spark):
    cases = {
        "user = alice": [],
        "pwd = madeup": [],
        f"see https://docs.example/ and {RANDOM_TOKEN}": [],
        "user = alice\nhost = db.example": [],
        "user = alice\npwd = madeup": [("account", "alice"), ("weak_assign", "madeup")],
        "user = alice\n\npwd = madeup": [],
        "user = alice\n[other]\npwd = madeup": [],
        f"user = alice {'x ' * 100} pwd = madeup": [],
        f"😀 {ACCESS} {RANDOM_TOKEN}": [
            ("access", ACCESS),
            ("random_token", RANDOM_TOKEN),
        ],
        "db://bob:madeup@db.example:5432/x": [
            ("url_user", "bob"),
            ("url_password", "madeup"),
            ("url_host", "db.example:5432"),
        ],
        "host: db.example, password: madeup99": [
            ("server", "db.example"),
            ("assign", "madeup99"),
        ],
    }
    for (text, expected), actual in zip(cases.items(), findings(spark, cases)):
        assert [(kind, text[start:end]) for kind, start, end in actual] == expected


def test_interval_join_matches_brute_force(spark, scattered):
    rng = random.Random(7)
    fragments = [
        "user=al",
        "pwd=made",
        "host=h.example",
        ACCESS,
        HEX * 3,
        RANDOM_TOKEN,
        "\n\n",
    ]
    fragments += ["x" * length for length in range(14)]
    texts = [" ".join(rng.choices(fragments, k=n)) for n in range(150)]
    assert findings(spark, texts, reach=20) == [
        brute_force_credentials(text, 20) for text in texts
    ]


@pytest.mark.parametrize("detector", DETECTORS, ids=lambda detector: detector.kind)
def test_prefilter_has_no_false_negatives(detector):
    rng = random.Random(8)
    fragments = [
        "PassWord",
        "pwd",
        "api_key",
        "User_Id",
        "HOST",
        "db://",
        "://al:made@",
        ACCESS,
        HEX[:12],
        RANDOM_TOKEN[:10],
    ]
    fragments += [ACCESS.replace("AKIA", "ASIA"), *" \t\n::==@/'\"é😀"]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(5000)]
    matching_texts = [text for text in texts if any(detector.spans(text))]
    assert len(matching_texts) > 20 and all(
        pc.match_substring_regex(matching_texts, detector.cue).to_pylist()
    )


def test_links_all_matches_in_large_credential_dump(spark):
    assert len(findings(spark, ["user=al pwd=made\n" * 20_000])[0]) == 40_000


def test_empty_input(spark):
    assert findings(spark, []) == []


def test_query_matches_reference_on_sample_and_edge_cases(spark, sample_dir, tmp_path):
    edge_cases = [
        f'é😀 TOKEN" :  "{HEX}"',
        f"api_key={ACCESS} apikey=short {ACCESS[:-1]} {HEX[:23]} G{HEX[:24]}G",
        "token=token=abcdef secret:token:abcdef ſecret=abcdef password\t=abcdef",
        "x " * 200_000 + HEX,
    ]
    rows = (
        read_sample_rows(sample_dir)
        + edge_case_rows()
        + [(doc_id, text) for text in edge_cases for doc_id in (None, -1, -1)]
    )
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.linked_secrets(spark, str(tmp_path))
    assert_same_rows(
        result.drop("spans"), [summarize_high_confidence_matches(*row) for row in rows]
    )
    assert "assign:3:46,hex:14:46" in {row.spans for row in result.collect()}


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    texts = ["password = short", "my token = madeup", f"{ACCESS}TOKEN={HEX}"]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = sorted(queries.linked_secrets(spark, str(tmp_path)).collect())
    expected = ["", "assign:3:17", "access:0:25,assign:20:58,hex:26:58"]
    assert [row.spans for row in result] == expected
    assert [row.base_sha256 for row in result] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
