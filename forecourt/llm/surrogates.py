"""Keyed, format-preserving pseudonymization of personal data (PII), implemented entirely in Spark SQL.

An entity's surrogate is derived from an HMAC of its value, so it is consistent across mentions and
documents and reveals nothing about the value without the key. Surrogates are then checked for collisions
across the corpus: one that collides with another entity's surrogate or with a real value is redrawn. When a
format is so saturated that draws keep colliding, its unused values are enumerated and assigned in keyed order.
A format is widened only for the entities that remain once those values are exhausted.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    format_string,
    isnull,
    least,
    length,
    lit,
    lower,
    mode,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from forecourt.functions.text import nested_literal
from forecourt.llm import personal_data as personal
from forecourt.llm.frames import (
    document_key,
    let,
    unpack_row,
    materialize_for_join,
    join_findings,
)
from forecourt.llm.people import GIVEN_NAMES, HAN_FAMILY_NAMES, common_names, find_names
from forecourt.llm.personal_data import CARD, EMAIL, IPV4, NAME, PHONE, SSN
from forecourt.operators.joins import join_dimension
from forecourt.operators.ordering import with_running_total
from forecourt.runtime import materialize

# After this many draws, a format is enumerated if it has at most VALUES_PER_ENTITY values per pending entity.
# That limit doubles with each subsequent draw.
DRAWS_BEFORE_LISTING = 4
VALUES_PER_ENTITY = 64
_VALUES_PER_ROW = 4096


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Maps each regex character class to its replacement alphabet. The first matching class takes precedence.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsHebrew}": _char_range("א", "י"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("か", "ち"),
    r"\p{IsKatakana}": _char_range("カ", "チ"),
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林",
    r"\p{L}": "bcdfghklmnprstvwz",
}
_OCTET_RANGES = {
    "1": range(10),
    "2": range(10, 100),
    "3": range(100, 256),
    "any": range(256),
}
# A format is a list of slots. Each slot is either the name of one of these pools or literal text.
_CHOICE_POOLS = {
    **{f"<{alphabet[0]}>": list(alphabet) for alphabet in _ALPHABETS.values()},
    **{
        f"<octet {digits}>": list(map(str, values))
        for digits, values in _OCTET_RANGES.items()
    },
    **{
        f"<{script} {gender}>": list(map(str.lower, names))
        for (script, gender), names in GIVEN_NAMES.items()
    },
    "<Han family>": HAN_FAMILY_NAMES,
}
# Prefixes and suffixes that a surrogate preserves: the country code, the card network, the top-level
# domain, and gendered surname endings.
_PRESERVED_PREFIX_PATTERNS = {PHONE: "^(?:[17]|..)", CARD: "^."}
_PRESERVED_SUFFIX_PATTERNS = {
    EMAIL: r"\.[^.]*$",
    NAME: "(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|ος|ου|ης|ova|ová|ov|ska|ski)$",
}


def _extract_by_kind(kind: Column, value: Column, patterns: dict[str, str]) -> Column:
    return coalesce(
        *(
            when(kind == name, regexp_extract(value, pattern, 0))
            for name, pattern in patterns.items()
        ),
        lit(""),
    )


def _hmac(key: bytes, message: Column) -> Column:
    padded_key = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _with_format(entities_df: DataFrame) -> DataFrame:
    """Add the ``format`` of each entity's surrogate, widened by one step per increment of ``widening``."""
    kind, value, widening, prefix, suffix = map(
        col, ["kind", "value", "widening", "head", "tail"]
    )

    def char_to_slot(character: Column) -> Column:
        cases = [
            when(character.rlike(pattern), f"<{alphabet[0]}>")
            for pattern, alphabet in _ALPHABETS.items()
        ]
        return coalesce(*cases, character)

    # Exclude a card number's check digit, which is computed from the other digits.
    body_end = length(value) - length(suffix) - (kind == CARD).cast("int")
    body = value.substr(length(prefix) + 1, body_end - length(prefix))
    pad_char = regexp_extract(concat(body, lit("x")), r"[\p{L}\p{N}]", 0)
    characters = regexp_extract_all(
        concat(repeat(pad_char, widening), body), lit("."), 0
    )
    default_format = concat(
        array(prefix), transform(characters, char_to_slot), array(suffix)
    )

    # IPv4 surrogates preserve octet lengths where possible, and stay valid until the address space is exhausted.
    def octet_to_slots(octet: Column) -> Column:
        num_digits = when(widening == 0, length(octet).cast("string")).otherwise("any")
        return array(lit("."), format_string("<octet %s>", num_digits))

    octet_slots = F.slice(flatten(transform(split(value, r"\."), octet_to_slots)), 2, 7)
    ipv4_format = concat(octet_slots, array_repeat(lit("<0>"), widening - 1))

    script_cases = [
        when(value.rlike(rf"^\p{{Is{script}}}"), script)
        for script in dict(GIVEN_NAMES.keys())
    ]
    name_slot = concat(lit("<"), coalesce(*script_cases), lit(" "), "gender", lit(">"))
    han_name_format = concat(
        lit(["<Han family>"]), array_repeat(name_slot, length(value) - 1 + widening)
    )
    slots = (
        when(kind == IPV4, ipv4_format)
        .when(name_slot.startswith("<Han"), han_name_format)
        .when(name_slot.isNotNull(), array_repeat(name_slot, widening + 1))
        .otherwise(default_format)
    )
    affixes = {
        "head": _extract_by_kind(kind, value, _PRESERVED_PREFIX_PATTERNS),
        "tail": _extract_by_kind(kind, value, _PRESERVED_SUFFIX_PATTERNS),
    }
    return entities_df.withColumns(affixes).select(
        *entities_df.columns, slots.alias("format")
    )


def _choices(slot: Column) -> Column:
    return coalesce(
        try_element_at(
            nested_literal(_CHOICE_POOLS, "map<string, array<string>>"), slot
        ),
        array(slot),
    )


def _render_format(indices: Column) -> Column:
    """Render ``format`` as a string, selecting each slot's choice by its entry in ``indices`` modulo the pool size."""

    def select_choice(slot: Column, index: Column) -> Column:
        return let(
            _choices(slot),
            lambda choices: choices[pmod(index, size(choices)).cast("int")],
        )

    def append_check_digit(text: Column) -> Column:
        check_digit = pmod(-personal.luhn_sum(concat(text, lit("0"))), lit(10)).cast(
            "string"
        )
        return when(col("kind") == CARD, concat(text, check_digit)).otherwise(text)

    return let(
        array_join(zip_with("format", indices, select_choice), ""), append_check_digit
    )


def _draw_surrogates(pending_df: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Add a candidate ``surrogate`` that depends only on the entity, the key and the ``attempt`` number."""
    seeded_df = pending_df.withColumn(
        "seed", _hmac(key, concat_ws("\n", "kind", lit(str(attempt)), "value"))
    )
    indices = let(
        col("seed"), lambda seed: transform("format", lambda _, i: xxhash64(seed, i))
    )
    return seeded_df.withColumn("surrogate", _render_format(indices)).drop("seed")


def _enumerate_surrogates(formats_df: DataFrame) -> DataFrame:
    """Generate all ``size`` possible ``surrogate`` values for each ``kind`` and ``format``."""

    def append_quotient(acc: Column, slot: Column) -> Column:
        dividend = element_at(acc, -1)
        return array_append(
            acc, call_function("div", dividend, size(_choices(slot)).cast("long"))
        )

    chunks_df = formats_df.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(_VALUES_PER_ROW)))
    )
    numbers = explode(
        sequence("start", least(col("start") + _VALUES_PER_ROW, "size") - 1)
    )
    indices = F.slice(
        aggregate("format", array("number"), append_quotient), 1, size("format")
    )
    numbered_df = chunks_df.repartition("format", "start").withColumn("number", numbers)
    return numbered_df.select(
        "kind", "format", _render_format(indices).alias("surrogate")
    )


def _reassign_saturated_formats(
    candidates_df: DataFrame, used_df: DataFrame, key: bytes, values_per_entity: int
) -> DataFrame:
    """Replace each candidate in a saturated format with an unused value, or with null if none remain."""
    group_cols = ["kind", "format"]
    cardinality = aggregate(
        "format", lit(1.0), lambda product, slot: product * size(_choices(slot))
    )
    counts_df = (
        candidates_df.groupBy(*group_cols)
        .count()
        .filter(cardinality <= col("count") * float(values_per_entity))
    )
    saturated_df = materialize(
        counts_df.select(*group_cols, cardinality.cast("long").alias("size"))
    )
    if saturated_df.isEmpty():
        return candidates_df

    def rank_by_hmac(df: DataFrame, col_name: str) -> DataFrame:
        hashed_df = materialize(
            df.withColumn("turn", _hmac(key, concat_ws("\n", lit(col_name), col_name)))
        )
        return with_running_total(hashed_df, group_cols, ["turn"], lit(1)).drop(
            "turn", "total"
        )

    unused_df = rank_by_hmac(
        _enumerate_surrogates(saturated_df).join(
            used_df, ["kind", "surrogate"], "left_anti"
        ),
        "surrogate",
    )
    flagged_df = join_dimension(candidates_df, saturated_df, group_cols, ["value"])
    pending_df = rank_by_hmac(
        flagged_df.filter("size is not null").drop("surrogate"), "value"
    )
    reassigned_df = pending_df.join(unused_df, [*group_cols, "before"], "left").drop(
        "before"
    )
    return materialize(
        flagged_df.filter("size is null").unionByName(reassigned_df).drop("size")
    )


def _given_name_surrogates(key: bytes) -> dict[str, str]:
    """Map each given name to its successor in a keyed cycle per script and gender, which rules out collisions."""
    surrogates = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        surrogates.update(zip(cycle, cycle[1:] + cycle[:1]))
    return surrogates


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a ``surrogate`` that is unique within its kind.

    When entities draw the same surrogate, the lowest value keeps it. A name with a ``gender`` gets a common given
    name of that gender and script, or several concatenated once those are exhausted. Only the common given names
    themselves can receive a surrogate that also appears as a value in ``entities_df``.
    """
    successors = _given_name_surrogates(key)
    successor = try_element_at(
        nested_literal(successors, "map<string, string>"), "value"
    )
    is_common_name = (col("kind") == NAME) & successor.isNotNull()
    assigned_dfs = [
        entities_df.filter(is_common_name).select(
            "kind", successor.alias("surrogate"), "value"
        )
    ]
    pending_df = entities_df.filter(~is_common_name).withColumn("widening", lit(0))
    used_df = entities_df.select("kind", col("value").alias("surrogate"))
    for attempt in count():
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
        used_df = used_df.union(assigned_dfs[-1].drop("value"))
        candidates_df = materialize(
            _draw_surrogates(_with_format(pending_df), key, attempt)
        )
        if attempt >= DRAWS_BEFORE_LISTING:
            candidates_df = _reassign_saturated_formats(
                candidates_df,
                used_df,
                key,
                VALUES_PER_ENTITY << (attempt - DRAWS_BEFORE_LISTING),
            )
        deduplicated_df = (
            candidates_df.dropna(subset="surrogate")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assigned_dfs.append(
            materialize(
                deduplicated_df.join(used_df, ["kind", "surrogate"], "left_anti")
            )
        )
        unassigned_df = candidates_df.join(
            assigned_dfs[-1], ["kind", "value"], "left_anti"
        )
        widening = col("widening") + isnull("surrogate").cast("int")
        pending_df = materialize(
            unassigned_df.withColumn("widening", widening).select(*pending_df.columns)
        )


def _match_mention_format(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Apply the mention's separators and capitalization to the surrogate."""

    def split_chars(text: Column) -> Column:
        return regexp_extract_all(text, lit("."), 0)

    # If a phone number was written without its country code, its normalized value has one more digit than the mention.
    digits = substr(
        surrogate, length(value) - length(personal.extract_digits(mention)) + 1
    )
    with_separators = zip_with(
        split(mention, "[0-9]"),
        split_chars(digits),
        lambda sep, digit: concat_ws("", sep, digit),
    )
    case_matched = zip_with(
        split_chars(mention),
        split_chars(surrogate),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return (
        when(kind.isin(PHONE, CARD, SSN), array_join(with_separators, ""))
        .when((kind == NAME) & (mention == upper(mention)), upper(surrogate))
        .when(kind.isin(EMAIL, NAME), array_join(case_matched, ""))
        .when(kind == IPV4, surrogate)
        .otherwise(mention)
    )


def _mentions(docs: DataFrame, people: DataFrame | None) -> DataFrame:
    """Extract each ``mention`` with its ``doc``, its index in the document (``place``), ``kind`` and ``value``.

    A document's first mention also carries the ``names`` pattern that was searched for.
    """
    mention = col("mention")
    texts_df = docs.select(document_key(), "text")
    if people is None:
        texts_df = texts_df.withColumn("names", lit(None).cast("string"))
    else:
        # Sort descending so that the regex alternation tries a name before any of its prefixes.
        names_pattern = array_join(
            sort_array(collect_set("name"), asc=False), "|"
        ).alias("names")
        texts_df = texts_df.join(
            materialize_for_join(people.groupBy("doc").agg(names_pattern)),
            "doc",
            "left",
        )
    matches = regexp_extract_all(
        "text", personal.mention_pattern(col("text"), col("names")), 0
    )
    mentions_df = texts_df.select(
        "doc", "names", posexplode(matches).alias("place", "mention")
    )
    mentions_df = mentions_df.withColumn("names", when(col("place") == 0, col("names")))
    mentions_df = mentions_df.withColumn("kind", personal.classify_mention(mention))
    return mentions_df.withColumn(
        "value", personal.normalize_mention(col("kind"), mention)
    )


def replace_personal_data(
    docs: DataFrame, key: bytes, names: DataFrame | None = None
) -> DataFrame:
    """Replace names, email and IPv4 addresses, and phone, card and social security numbers in ``text``,
    and add the number of replaced mentions as ``n_replaced``.

    Surrogates preserve the original's script, capitalization and separators. Card numbers stay Luhn-valid, and
    names keep their gender. Across the corpus, mentions of the same entity get the same surrogate and different
    entities get different ones. ``names`` is a lookup table of any size that extends ``people.common_names``; a
    larger table improves recall.

    Keep ``key`` secret. Query plans contain values derived from it, and the shared scratch directory stores the
    mentions until the application ends, so treat both as being as sensitive as the corpus itself.

    Every row is returned, and text with no mentions, including null or empty text, is unchanged. Ids may be null
    or duplicated; identical texts produce identical output. Other columns pass through unchanged, except that an
    existing ``n_replaced`` is overwritten.
    """
    if not key:
        raise ValueError("the key must not be empty")
    common_names_df = common_names(docs.sparkSession)
    people = find_names(
        docs,
        (
            common_names_df
            if names is None
            else common_names_df.union(names.select(*common_names_df.columns))
        ),
    )
    mentions_df = materialize(_mentions(docs, people))
    occurrences_df = mentions_df.filter("kind is not null").select(
        "kind", "value", lit(None).cast("string").alias("gender")
    )
    if people is not None:
        occurrences_df = occurrences_df.union(
            people.select(lit(NAME), lower("name"), "gender")
        )
    entities_df = materialize(
        occurrences_df.groupBy("kind", "value").agg(
            mode("gender", deterministic=True).alias("gender")
        )
    )
    resolved_df = join_dimension(
        mentions_df,
        materialize(assign_surrogates(entities_df, key)),
        ["kind", "value"],
        ["doc", "place"],
    )

    replacement = _match_mention_format(
        *map(col, ["mention", "kind", "value", "surrogate"])
    )
    edit = struct(
        "place", replacement.alias("written"), col("kind").isNotNull().alias("replaced")
    )
    edits_df = resolved_df.groupBy("doc").agg(
        sort_array(collect_set(edit)).alias("edits"), F.max("names").alias("names")
    )

    text = col("row.text")
    segments = split(text, personal.mention_pattern(text, col("names")))
    rewritten_text = array_join(
        zip_with(
            segments, "edits.written", lambda segment, new: concat_ws("", segment, new)
        ),
        "",
    )
    return unpack_row(
        join_findings(docs, edits_df),
        text=when(col("edits").isNull(), text).otherwise(rewritten_text),
        n_replaced=zeroifnull(array_size(array_remove("edits.replaced", False))).cast(
            "long"
        ),
    )
