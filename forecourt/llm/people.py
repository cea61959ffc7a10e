"""Detect person names in text using only Spark SQL.

Every short word sequence that could be a name is a candidate. A candidate is accepted if it follows a title or its
first word matches a name lookup table. It is truncated before the first *common word*: one that is not in that table
and is mostly lowercase across the corpus. In caseless scripts, a word is common if it usually does not follow a name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from forecourt.llm.frames import document_key
from forecourt.operators.joins import fits_broadcast, join_dimension
from forecourt.runtime import create_local_table, materialize

FEMALE, MALE, FAMILY = "female", "male", "family"

# Common given names by script and gender, used both to detect names and as surrogates for one another.
GIVEN_NAMES = {
    ("Latin", FEMALE): (
        "Aisha Alice Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah "
        "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika "
        "Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", MALE): (
        "Ahmed Andreas Andrew Antonio Carlos Charles Christopher Daniel David François Hans Jacques James Javier Jean "
        "John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Michel Miguel Mohammed Nicolas Paul "
        "Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        FEMALE,
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        MALE,
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ("Arabic", FEMALE): "خديجة زينب عائشة فاطمة ليلى مريم".split(),
    ("Arabic", MALE): "إبراهيم أحمد خالد محمد مصطفى يوسف".split(),
    ("Han", FEMALE): "芳 娜 敏 静 丽 娟".split(),
    ("Han", MALE): "伟 强 磊 勇 杰 明".split(),
}
# Common Han family names, plus English family names that are also common words.
HAN_FAMILY_NAMES = "王 李 张 刘 陈 杨 赵 吴 徐 孙".split()
FAMILY_NAMES = [
    *HAN_FAMILY_NAMES,
    *"Baker Black Brown Cook Green Hall Hill King Long Stone White Wood Young".split(),
]
# Honorifics that mark the following words as a name, keyed by the gender they imply.
TITLES = {
    FEMALE: "Frau|Madame|Miss|Mlle|Mme|Mrs|Ms|Señora|Sra",
    MALE: "Herr|Monsieur|Mr|Señor|Sr",
    None: "Dr|Prof",
}
# Stop words that are always treated as common words, regardless of corpus size.
FUNCTION_WORDS = (
    "and are at but for from has in is of on or that the this to was who with".split()
)

_TITLE_PATTERN = rf"(?:(?:{'|'.join(TITLES.values())})\.?\h+)"
_CAPITALIZED_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++"
_ARABIC_WORD = r"[\p{IsArabic}&&\p{L}]{2,}+"
_PARTICLES = "al|bin|da|de|del|della|den|der|di|du|ibn|la|le|van|von"
_NEXT_NAME_PART = (
    rf"(?:(?:\h++|-)(?:\p{{Lu}}\.\h*+|(?:{_PARTICLES})[\h-]){{0,3}}{_CAPITALIZED_WORD})"
)
_TITLED_NAME = rf"{_TITLE_PATTERN}{{1,3}}(?:\p{{Lu}}\.\h*+){{0,3}}{_CAPITALIZED_WORD}{_NEXT_NAME_PART}{{0,2}}"
_SPACED_NAME = rf"{_TITLED_NAME}|{_CAPITALIZED_WORD}{_NEXT_NAME_PART}{{1,2}}|{_ARABIC_WORD}\h++{_ARABIC_WORD}"
# Use a lookahead to capture overlapping candidates, since a name may start at any word in a sequence.
_CANDIDATE_PATTERN = (
    rf"(?=[^\x00-@\[-\x7f])(?=(\p{{IsHan}}{{2,3}}|(?<!\p{{L}})(?:{_SPACED_NAME})))"
)


def common_names(spark: SparkSession) -> DataFrame:
    """Return a small lookup table of ``name`` and ``role`` (``female``, ``male`` or ``family``)."""
    given_name_rows = [
        (name, gender) for (_, gender), names in GIVEN_NAMES.items() for name in names
    ]
    return create_local_table(
        spark,
        given_name_rows + [(name, FAMILY) for name in FAMILY_NAMES],
        "name string, role string",
    )


def _is_han(text: Column) -> Column:
    return text.rlike(r"^\p{IsHan}")


def _find_name_candidates(docs: DataFrame, name_lookup_df: DataFrame) -> DataFrame:
    """Count, per ``doc``, each candidate sequence of ``words`` that has a ``title`` or starts with a known name."""
    candidate, title = col("run"), col("title")
    matches = explode(regexp_extract_all("text", lit(_CANDIDATE_PATTERN)))
    candidates_df = docs.select(document_key(), "text").select(
        "doc", matches.alias("run")
    )
    # A Han name is a one-character family name followed by a one- or two-character given name.
    han_splits = array_distinct(
        array(
            *[
                array(candidate.substr(1, 1), candidate.substr(2, length))
                for length in (1, 2)
            ]
        )
    )
    name_words = regexp_extract_all(
        substr(candidate, F.length(title) + 1),
        lit(f"{_CAPITALIZED_WORD}|{_ARABIC_WORD}"),
        0,
    )
    parsed_df = (
        candidates_df.withColumn(
            "title", regexp_extract(candidate, f"^{_TITLE_PATTERN}*", 0)
        )
        .withColumn(
            "words",
            explode(when(_is_han(candidate), han_splits).otherwise(array(name_words))),
        )
        .withColumn("word", lower(get("words", 0)))
    )
    is_likely_name = (title != "") | when(
        _is_han(candidate), col("is_family")
    ).otherwise(col("is_given"))
    return (
        join_dimension(parsed_df, name_lookup_df, ["word"], ["doc"])
        .filter(is_likely_name)
        .groupBy("doc", "title", "words")
        .count()
    )


def _find_common_words(docs: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Return the words in ``parts_df`` that are mostly lowercase and mostly occur outside name candidates."""
    candidate_counts_df = materialize(
        parts_df.groupBy("word").agg(F.sum("count").alias("in_runs"))
    )
    raw_word = explode(regexp_extract_all("text", lit(r"\p{L}++"), 0))
    occurrences_df = docs.select(raw_word.alias("written")).withColumn(
        "word", lower("written")
    )
    if fits_broadcast(candidate_counts_df):
        occurrences_df = occurrences_df.join(
            broadcast(candidate_counts_df), "word", "left_semi"
        )
    counts_df = occurrences_df.groupBy("word").agg(
        count("*").alias("uses"), expr("count_if(written != word) AS capitalized")
    )
    common_df = counts_df.join(candidate_counts_df, "word").filter(
        col("uses") > 2 * greatest("capitalized", "in_runs")
    )
    return common_df.select("word", lit(True).alias("is_ordinary"))


def find_names(docs: DataFrame, names: DataFrame) -> DataFrame | None:
    """Return each ``name`` as written in each ``doc``, with ``gender`` for given names, or None if there are no candidates.

    ``names`` has the same schema as ``common_names``. Each output name is a single word, or a full name in Han script.
    Initials and particles such as "van" are excluded. A name without a title needs at least two words, so a
    standalone given name is not detected.
    """
    role = col("role")
    position = col("place")
    title = col("title")
    name_lookup_df = names.groupBy(lower("name").alias("word")).agg(
        bool_or(role == FAMILY).alias("is_family"),
        bool_or(role != FAMILY).alias("is_given"),
        F.min(when(role.isin(FEMALE, MALE), role)).alias("gender"),
    )
    name_lookup_df = materialize(name_lookup_df)
    candidates_df = materialize(_find_name_candidates(docs, name_lookup_df))
    if candidates_df.isEmpty():
        return None
    parts_df = candidates_df.select(
        "*", posexplode("words").alias("place", "name")
    ).withColumn("word", lower("name"))
    word_flags_df = materialize(
        name_lookup_df.join(_find_common_words(docs, parts_df), "word", "full")
    )

    is_han = _is_han(col("words")[0])
    follows_title = (title != "") & (position == 0)
    is_common_word = (col("is_ordinary") & isnull("is_given") & ~follows_title) | col(
        "word"
    ).isin(FUNCTION_WORDS)
    ends_name = when(is_han, (position > 0) & isnull("gender")).otherwise(
        is_common_word
    )
    title_genders = [
        when(title.rlike(rf"(?:{TITLES[gender]})[.\h]"), gender)
        for gender in (FEMALE, MALE)
    ]
    gender = coalesce(when(follows_title, coalesce(*title_genders)), "gender").alias(
        "gender"
    )
    name_length = coalesce(F.min(when(ends_name, position)), size("words"))
    full_name = array(
        struct(
            array_join("words", "").alias("name"),
            get("parts.gender", 1).alias("gender"),
        )
    )
    name_parts = transform(
        F.slice("parts", 1, "length"),
        lambda part: struct(
            part["name"].alias("name"),
            when(col("length") > 1, part["gender"]).alias("gender"),
        ),
    )
    return materialize(
        join_dimension(parts_df, word_flags_df, ["word"], ["doc"])
        .groupBy("doc", "title", "words")
        .agg(
            name_length.alias("length"),
            sort_array(collect_list(struct(position, "name", gender))).alias("parts"),
        )
        .filter((title != "") | (col("length") > 1))
        .select("doc", inline(when(is_han, full_name).otherwise(name_parts)))
    )
