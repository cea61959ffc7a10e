"""Tests that PII surrogates preserve type, format, gender, script, uniqueness and coreference.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import hmac
import ipaddress
import random
import re

import pytest
from pyspark.sql.functions import lit

from forecourt.llm import queries, surrogates
from forecourt.llm.__main__ import main
from forecourt.llm.people import GIVEN_NAMES
from forecourt.llm.surrogates import replace_personal_data
from forecourt.operators import joins
from forecourt.runtime import create_local_table
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    assert_same_rows,
    read_sample_rows,
    random_words,
)
from tests.support import get_physical_plan

KEY = b"made up for the test"
TEXTS = {
    "email": "Write to Jo.Doe7@mail.example.com, or jo.doe7@mail.example.com.",
    "same email": "jo.doe7@mail.example.com",
    "phones": "+1 (212) 555-0142 / 212-555-0142 / +49 30 5550142",
    "cards": "4111111111111111 / 4111-1111-1111-1111",
    "numbers": "192.0.2.17 / 000-12-3456",
    "people": "Anna Schmidt met Dr. Peter Lopez. Later Schmidt thanked Peter.",
    "cyrillic": "Ольга Петрова и Иван Петров",
    "clean": "Version 4.0.1, order 4111111111111112, 1.2.3.4.5, 300.1.1.1, Anna alone, at 12:30 on 2020-01-02.",
    "after a decoy": "4111111111111112 then 192.0.2.17",
    "signed": "Anna Schmidt wrote. Signed: ANNA\n  SCHMIDT, anna schmidt",
    "spaced phones": "212 555 0142 / (212)5550142 / 212-555-0142",
    "more people": "Kevin Brown and Priya Patel saw a brown dog and John F. Kennedy.",
    "particle": "Dr. Ludwig van Beethoven",
    "titled": "Ms. Oksana Kovalenko and Mr. Taras Kovalenko",
    "ordinary": "John The Baptist. The door is open.",
    "han": "昨天王伟和李娜见面，明天国王来。",
    "arabic": "قال محمد الخطيب",
}


def apply_surrogates(spark, texts, key=KEY, names=None):
    result = replace_personal_data(
        create_documents_df(spark, enumerate(texts)), key, names
    )
    return [row.text for row in sorted(result.collect())]


@pytest.fixture(scope="module")
def new(spark):
    return dict(zip(TEXTS, apply_surrogates(spark, TEXTS.values())))


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize(
    "case", ["email", "phones", "spaced phones", "cards", "numbers"]
)
def test_surrogate_preserves_original_format(new, case):
    assert shape(new[case]) == shape(TEXTS[case])
    assert not set(new[case].split(" / ")) & set(TEXTS[case].split(" / "))


def test_entity_variants_map_to_same_surrogate(new):
    assert (
        new["email"].lower() == f"write to {new['same email']}, or {new['same email']}."
    )
    assert new["same email"].endswith(".com") and "doe" not in new["same email"]
    with_country_code, without_country_code, foreign = map(
        digits, new["phones"].split("/")
    )
    assert with_country_code == f"1{without_country_code}" and foreign.startswith("49")
    assert set(map(digits, new["spaced phones"].split("/"))) == {without_country_code}
    name = " ".join(new["people"].split()[:2])
    assert (
        new["signed"].split()
        == f"{name} wrote. Signed: {name.upper()}, {name.lower()}".split()
    )


def test_card_numbers_and_ip_addresses_remain_valid(new):
    plain, grouped = map(digits, new["cards"].split("/"))
    assert plain == grouped and plain.startswith("4")
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(plain[::-1])
        )
        % 10
        == 0
    )
    assert (
        new["after a decoy"]
        == f"4111111111111112 then {ipaddress.ip_address(new['numbers'].split()[0])}"
    )


def test_names_preserve_gender_script_and_coreference(new):
    match = re.fullmatch(
        r"(\w+) (\w{7}) met Dr\. (\w+) (\w{5})\. Later \2 thanked \3\.", new["people"]
    )
    assert (
        match[1] in GIVEN_NAMES["Latin", "female"]
        and match[3] in GIVEN_NAMES["Latin", "male"]
    )
    assert not {"Anna", "Schmidt", "Peter", "Lopez"} & set(match.groups())
    match = re.fullmatch(
        "(.+) [А-Я][а-я]{3}ова и (.+) [А-Я][а-я]{3}ов", new["cyrillic"]
    )
    assert (
        match[1] in GIVEN_NAMES["Cyrillic", "female"]
        and match[2] in GIVEN_NAMES["Cyrillic", "male"]
    )


def test_names_with_initials_particles_and_titles(new):
    female_names = GIVEN_NAMES["Latin", "female"]
    male_names = GIVEN_NAMES["Latin", "male"]
    match = re.fullmatch(
        r"(\w+) (\w+) and (\w+) (\w+) saw a brown dog and (\w+) F\. (\w+)\.",
        new["more people"],
    )
    assert (
        match[1] in male_names and match[3] in female_names and match[5] in male_names
    )
    assert not set(match.groups()) & {"Brown", "Patel", "Kennedy"} and (
        match[1],
        match[3],
    ) != ("Kevin", "Priya")
    assert re.fullmatch(r"Dr\. (?!Ludwig)\w{6} van (?!Beethoven)\w{9}", new["particle"])
    match = re.fullmatch(
        r"Ms\. (\w+) (?!Kovalenko)(\w{9}) and Mr\. (\w+) \2", new["titled"]
    )
    assert match[1] in female_names and match[3] in male_names


def test_names_in_caseless_scripts(new):
    match = re.fullmatch("昨天(?!王伟).(.)和(?!李娜).(.)见面，明天国王来。", new["han"])
    assert (
        match[1] in GIVEN_NAMES["Han", "male"]
        and match[2] in GIVEN_NAMES["Han", "female"]
    )
    verb, given_name, family_name = new["arabic"].split()
    assert verb == "قال" and given_name in set(GIVEN_NAMES["Arabic", "male"]) - {"محمد"}
    assert re.fullmatch("(?!الخطيب)[ء-ي]{6}", family_name)


@pytest.mark.parametrize("case", ["clean", "ordinary"])
def test_non_pii_text_is_unchanged(new, case):
    assert new[case] == TEXTS[case]


def test_precision_recall_and_consistency_on_labelled_text(spark):
    rng = random.Random(1)
    filler_words = random_words("plain", 60)
    given_names, family_names = (
        [
            f"{word}{suffix}".title()
            for word in random_words(suffix, 100, "de")
            if "ß" not in word
        ]
        for suffix in "ox"
    )
    # Every tenth given name is omitted from the lookup table, so it is only detected after a title.
    known_names = [(name, "female") for i, name in enumerate(given_names) if i % 10]
    names_df = create_local_table(spark, known_names, "name string, role string")
    labelled_docs = []
    for _ in range(300):
        first, last, filler = (
            rng.choice(given_names),
            rng.choice(family_names),
            rng.choices(filler_words, k=14),
        )
        name_forms = [
            [first, last],
            ["Ms.", first, last],
            [first, "de", last],
            [first, last, filler[0].title()],
        ]
        first_mention = rng.choice(name_forms)
        later_mention = rng.choice([last, last.upper()])
        tokens = [
            *filler[1:6],
            *first_mention,
            *filler[6:12],
            later_mention,
            "-",
            *map(str.title, filler[12:]),
        ]
        labelled_docs.append(
            [(token, token.title() in (first, last)) for token in tokens]
        )
    texts = apply_surrogates(
        spark,
        [" ".join(token for token, _ in tokens) for tokens in labelled_docs],
        names=names_df,
    )

    aligned = [
        (*labelled_token, new)
        for doc, text in zip(labelled_docs, texts)
        for labelled_token, new in zip(doc, text.split(), strict=True)
    ]
    changed = [
        (old.lower(), is_name, new.lower())
        for old, is_name, new in aligned
        if old != new
    ]
    true_positives = sum(is_name for _, is_name, _ in changed)
    print(
        f"precision {true_positives / len(changed):.3f}, recall {true_positives / sum(is_name for _, is_name, _ in aligned):.3f}"
    )
    assert true_positives == len(changed) and true_positives >= 0.9 * sum(
        is_name for _, is_name, _ in aligned
    )
    assert (
        len(set(changed))
        == len({old for old, _, _ in changed})
        == len({new for _, _, new in changed})
    )


def test_surrogates_are_deterministic_per_key(spark, new):
    assert apply_surrogates(spark, [TEXTS["same email"]]) == [new["same email"]]
    assert apply_surrogates(spark, [TEXTS["same email"]], b"another") != [
        new["same email"]
    ]
    expected = hmac.digest(hashlib.sha256(KEY).digest(), "é".encode(), "sha256").hex()
    assert spark.range(1).select(surrogates._hmac(KEY, lit("é"))).first()[0] == expected


def test_format_widens_only_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "DRAWS_BEFORE_LISTING", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    half_capacity_emails = [
        f"{user}@{host}.test" for user in range(10) for host in range(5)
    ]
    values = (
        half_capacity_emails
        + [f"{user}@{host}.example" for user in range(10) for host in range(9)]
        + ["_@-.example"]
    )
    values += [".".join(f"{number:04}") for number in [*range(5000), 9999]]
    actual = apply_surrogates(spark, values * 2)
    assert actual[: len(values)] == actual[len(values) :]
    assert len(set(actual)) == len(values) and not set(actual) & set(values)
    widened_formats = [
        shape(old) for old, new in zip(values, actual) if shape(old) != shape(new)
    ]
    assert sorted(widened_formats) == ["9.9.9.9"] * 2 + ["9@9.aaaaaaa"] * 80 + [
        "_@-.aaaaaaa"
    ]
    assert all(ipaddress.ip_address(value) for value in actual if "@" not in value)


def test_cli_requires_secret_key(spark, sample_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["replace-personal-data", sample_dir, f"{tmp_path}/output"])
    assert queries.SURROGATE_KEY_SETTING in capsys.readouterr().err


def test_edge_case_rows_and_conflicting_columns(spark, new):
    pii_templates = [
        (doc_id, "x " * length + "{}")
        for doc_id, length in [(None, 0), (5, 1), (5, 1), (5, 2), (6, 300_000)]
    ]
    rows = edge_case_rows() + [
        (doc_id, text.format(TEXTS["same email"])) for doc_id, text in pii_templates
    ]
    result = replace_personal_data(
        add_conflicting_columns(create_documents_df(spark, rows)), KEY
    )
    expected = [(*row, 0, "extra") for row in edge_case_rows()]
    expected += [
        (doc_id, text.format(new["same email"]), 1, "extra")
        for doc_id, text in pii_templates
    ]
    assert_same_rows(result.select("doc_id", "text", "n_replaced", "edits"), expected)


def test_handles_empty_input(spark):
    assert apply_surrogates(spark, []) == []


def test_pii_surrogates_query_replaces_sample_pii_without_python_udfs(
    spark, sample_dir
):
    result = queries.pii_surrogates(spark, sample_dir)
    texts = {row.doc_id: row.text for row in result.collect()}
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+")
    assert any(pii_pattern.search(row[1]) for row in read_sample_rows(sample_dir))
    for doc_id, text, _, _ in read_sample_rows(sample_dir):
        assert not any(value in texts[doc_id] for value in pii_pattern.findall(text))
        assert texts[doc_id] == text or re.search(r"@|\d\d", text)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
