"""Vehicle catalog lookups: find the makes and models mentioned in a text, and validate make/model pairs.

A catalog of typical size is inlined into the query plan, so that both lookups are plain
projections. A larger one uses joins. ``prepare_catalog`` chooses the strategy by size.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    lower,
    reverse,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from forecourt.functions.text import nested_literal, find_occurrences
from forecourt.operators.joins import salted_join
from forecourt.runtime import materialize

MAX_INLINE_ROWS = 5_000
MAX_INLINE_NAME_LENGTH = 100

# Schema of a searchable make or model. Mentions sort in catalog order. ``name`` and ``make_name``
# are lowercase, and ``model`` is null when the mention refers to the make itself.
_MENTION_SCHEMA = "struct<make_pos int, model_pos int, name string, make_name string, make string, model string>"

# Lengths of the name prefixes used as join keys between a large catalog and the texts.
_PREFIX_LENGTHS = (0, 1, 2, 4, 8)


class Catalog(Protocol):
    """Interface for a searchable vehicle catalog."""

    def with_mentions(self, ads: DataFrame, title: Column, body: Column) -> DataFrame:
        """Add ``mentions``, a short array of candidate makes and models for a lowercase title and body.

        It includes at least every name that occurs in ``title``, or in ``body`` followed by a space.
        """

    def with_listed(self, ads: DataFrame, make: str, model: str) -> DataFrame:
        """Add ``listed``, which is true where the make/model pair exists in the catalog."""


class _InlineCatalog:
    """Catalog that finds all names in one scan of the text and looks them up in map literals."""

    def __init__(self, rows: Sequence[Row]):
        self._models = defaultdict(list)
        self._mentions = defaultdict(list)
        for row in sorted(rows):
            mention = row.asDict()
            if row.make not in self._models:
                self._mentions[row.make_name].append(
                    mention | {"name": row.make_name, "model": None}
                )
            self._mentions[row.name].append(mention)
            self._models[row.make].append(row.model)

    def with_mentions(self, ads: DataFrame, title: Column, body: Column) -> DataFrame:
        # Texts are scanned in reverse, so that a match in the body can only start after a space.
        # The scan returns only the longest name at a position, so each entry also includes its suffixes.
        # Spark map lookups are linear scans, so the names are bucketed into one small map per last character.
        by_last_char = defaultdict(dict)
        for name in self._mentions:
            suffix_mentions = [
                self._mentions.get(name[start:], []) for start in range(len(name) + 1)
            ]
            by_last_char[name[-1:]][name[::-1]] = [
                mention for mentions in suffix_mentions for mention in mentions
            ]
        index = nested_literal(
            by_last_char, f"map<string, map<string, array<{_MENTION_SCHEMA}>>>"
        )
        reversed_names = [name[::-1] for name in self._mentions]
        matches = array_union(
            find_occurrences(reverse(title), reversed_names),
            find_occurrences(reverse(body), reversed_names, after=" "),
        )
        mentions = transform(matches, lambda name: index[name.substr(1, 1)][name])
        return ads.withColumn("mentions", flatten(mentions))

    def with_listed(self, ads: DataFrame, make: str, model: str) -> DataFrame:
        models_by_make = nested_literal(self._models, "map<string, array<string>>")
        return ads.withColumn(
            "listed", array_contains(models_by_make[col(make)], col(model))
        )


class _JoinedCatalog:
    """Catalog that finds names by joining the substrings of each distinct text to name prefixes."""

    def __init__(self, models: DataFrame):
        self._pairs = models.select("make", "model").distinct()
        makes = (
            models.groupBy("make_name", "make")
            .agg(F.min(struct("make_pos", "model_pos")).alias("place"))
            .select("place.*", col("make_name").alias("name"), "make_name", "make")
        )
        prefix_length = greatest(
            *[when(length("name") >= size, size) for size in _PREFIX_LENGTHS]
        )
        self._by_prefix = models.unionByName(makes, allowMissingColumns=True).select(
            left("name", prefix_length).alias("prefix"),
            struct(*models.columns).alias("mention"),
        )

    def with_mentions(self, ads: DataFrame, title: Column, body: Column) -> DataFrame:
        text = concat_ws("\n", title, body)
        keyed_ads = materialize(
            ads.withColumns({"_text": text, "_text_id": unhex(sha2(text, 256))})
        )
        texts = keyed_ads.select("_text_id", "_text").distinct()
        start_positions = sequence(lit(1), length("_text") + 1)

        def extract_substrings(size: int) -> Column:
            return transform(
                start_positions, lambda start: substr("_text", start, lit(size))
            )

        prefixes = explode(
            array_distinct(concat(*map(extract_substrings, _PREFIX_LENGTHS)))
        ).alias("prefix")
        # Salt the join to handle skew: the most common letters and bigrams occur in nearly every text.
        matches = (
            salted_join(
                texts.select("_text_id", prefixes),
                self._by_prefix,
                ["prefix"],
                ["_text_id"],
                "inner",
            )
            .join(texts, "_text_id")
            .filter(contains("_text", "mention.name"))
            .groupBy("_text_id")
            .agg(collect_list("mention").alias("mentions"))
        )
        return salted_join(
            keyed_ads.drop("_text"), matches, ["_text_id"], ["row_id"]
        ).drop("_text_id")

    def with_listed(self, ads: DataFrame, make: str, model: str) -> DataFrame:
        pairs = self._pairs.toDF(make, model).withColumn("listed", lit(True))
        return salted_join(materialize(ads), pairs, [make, model], ["row_id"])


def prepare_catalog(catalog: DataFrame) -> Catalog:
    """Build a searchable catalog from a table of ``make_pos``, ``make``, ``model_pos`` and ``model``."""
    models = catalog.select(
        "make_pos",
        "model_pos",
        lower("model").alias("name"),
        lower("make").alias("make_name"),
        "make",
        "model",
    )
    rows = models.take(MAX_INLINE_ROWS + 1)
    max_name_length = max(
        (len(name) for row in rows for name in (row.name, row.make_name)), default=0
    )
    if len(rows) <= MAX_INLINE_ROWS and max_name_length <= MAX_INLINE_NAME_LENGTH:
        return _InlineCatalog(rows)
    return _JoinedCatalog(models)
