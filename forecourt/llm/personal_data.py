"""Detect, classify and normalize mentions of personal data (PII) in text using only Spark SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from forecourt.functions.text import fill_template
from forecourt.llm.frames import let

EMAIL = "email"
CARD = "card"
PHONE = "phone"
SSN = "ssn"
IPV4 = "ipv4"
NAME = "name"

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Formats of each numeric PII type. Order matters: the first pattern that matches at a position takes precedence.
_NUMBER_PATTERNS = {
    CARD: "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    SSN: "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    IPV4: rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
    PHONE: (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?|[0-9]{3}[ .-][0-9]{3}[ .-])[0-9]{4}"
        r"|\+1(?:[ .-]?[0-9]){10}|\+[2-9](?:[ .()-]{0,2}[0-9]){7,14}"
    ),
}
_ANY_NUMBER_PATTERN = rf"(?=[0-9+(])(?<![0-9A-Za-z])(?<![0-9]\.)(?:{'|'.join(_NUMBER_PATTERNS.values())})(?![0-9A-Za-z]|\.[0-9])"
_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
_EMAIL_PATTERN = (
    rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++@[\p{{L}}\p{{N}}.-]+\.\p{{L}}{{2,}}"
)
# A letter from a script that separates words with spaces.
_NON_CJK_LETTER = r"[\p{L}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]"
_ANY_NAME = "(?iu:{names})"
_WHOLE_NAME = f"{_ANY_NAME}(?!{_NON_CJK_LETTER})"
_ADJACENT_TO_NAME = (
    rf"(?={_ANY_NAME}\s+{_WHOLE_NAME})|(?<=(?<!{_NON_CJK_LETTER}){_ANY_NAME}\s{{1,9}})"
)
_NAME_PATTERN = rf"(?<!{_NON_CJK_LETTER})(?={_WHOLE_NAME})(?:(?!\p{{Ll}})|{_ADJACENT_TO_NAME}){_WHOLE_NAME}"


def mention_pattern(text: Column, names: Column) -> Column:
    """Build a regex that matches every PII mention in ``text``, or null if the text cannot contain any.

    ``names`` is the ``|``-delimited list of names that ``people.find_names`` found in the text. Names match
    case-insensitively anywhere in the text, so a later "SCHMIDT" is treated like the one in "Anna Schmidt".
    A lowercase name only matches next to another name, since it could also be a common word.
    """
    alternatives = concat_ws(
        "|",
        when(text.contains("@"), lit(_EMAIL_PATTERN)),
        when(text.rlike("[0-9]"), lit(_ANY_NUMBER_PATTERN)),
        fill_template(_NAME_PATTERN, names=names),
    )
    return let(alternatives, lambda pattern: when(pattern != "", pattern))


def extract_digits(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def classify_mention(mention: Column) -> Column:
    """Return the PII type of a ``mention_pattern`` match, or null for a card number that fails the Luhn check."""
    pii_type = when(mention.contains("@"), EMAIL).when(mention.rlike(r"^\p{L}"), NAME)
    for number_type, pattern in _NUMBER_PATTERNS.items():
        is_valid = (
            luhn_sum(extract_digits(mention)) % 10 == 0
            if number_type == CARD
            else lit(True)
        )
        pii_type = pii_type.when(
            mention.rlike(f"^(?:{pattern})$"), when(is_valid, number_type)
        )
    return pii_type


def normalize_mention(pii_type: Column, mention: Column) -> Column:
    """Return a mention's canonical form: digits for cards, SSNs and phones (with country code), otherwise lowercase."""
    digits = extract_digits(mention)
    needs_country_code = (
        (pii_type == PHONE) & ~mention.startswith("+") & (length(digits) == 10)
    )
    return (
        when(needs_country_code, concat(lit("1"), digits))
        .when(pii_type.isin(PHONE, CARD, SSN), digits)
        .otherwise(lower(mention))
    )
