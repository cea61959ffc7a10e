"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from forecourt.runtime import create_local_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er an in on re ed ing ly wh sh ea".split(),
    "de": "sch ein ung keit ver ge ü ß ch pf tz ä".split(),
    "ru": "ст но то на ен ов ни ра во ко ы я".split(),
}
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "row doc _salt _group _slice before total id content place start end kept score guess lines left repeats kind "
    "value edits count block size digest tokens set_id host ids shard slot lang_pred n_lines_removed n_replaced "
    "contaminated overlap_words findings parts n_words found cluster distance inertia stored n form low high first "
    "second cut output scanned notices labels"
).split()


def random_words(seed, count, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def random_text(seed, count, lang="en"):
    return " ".join(random_words(seed, count, lang))


def random_lines(seed, count, lang="en"):
    return [random_text(f"{seed}.{line_no}", 12, lang) for line_no in range(count)]


def replace_words(words, positions, seed):
    """Join ``words`` into a text, replacing those at ``positions`` with new words."""
    return " ".join(
        f"new{seed}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    )


def edge_case_rows():
    """Return rows covering nulls, blanks, a very long text, duplicate texts, rows and ids, and boundary ids."""
    duplicate_text = "\n".join(random_lines("copied", 6))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n \r\n\n"),
        (9004, "word"),
        (9005, "12 345 ?!"),
        (9006, "\n".join(random_lines("long", 3000))),
        (9007, "Ünï cödé 😀 ΟΔΟΣ line\x0bfeed\x1cİ " * 9),
        (9008, duplicate_text),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9010, random_text("one text", 60)),
        (9010, random_text("another text", 60)),
        (9011, random_text("twice", 60)),
        (9011, random_text("twice", 60)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), random_text("lowest", 55)),
        (2**63 - 2, random_text("highest", 55)),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (``doc_id``, ``text``, ``lang``, ``source``) rows, padding omitted fields with null."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_local_table(spark, rows_with_length, SCHEMA).repartition(
        num_partitions
    )


def add_conflicting_columns(docs):
    """Add columns whose names collide with those the operators use, plus a map column."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return docs.withColumns({**extra_columns, "a.b c": create_map(lit(1), lit(2))})


def read_sample_rows(data_dir):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_duckdb_query(data_dir, table_name, statement):
    """Run a DuckDB statement against one of the sample tables and return the rows."""
    with duckdb.connect() as connection:
        connection.from_arrow(pq.read_table(f"{data_dir}/{table_name}.parquet")).create(
            table_name
        )
        return connection.sql(statement).fetchall()


def rank(doc_id):
    return float("inf") if doc_id is None else doc_id


def assert_same_rows(result, expected):
    """Assert that a DataFrame contains exactly the ``expected`` tuples, including duplicates, in any order."""
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)
