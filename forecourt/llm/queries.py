"""Queries that run each operator with production settings, given a Spark session and a data directory.

The directory contains ``documents.parquet``, plus ``benchmark.parquet`` for decontamination and
``embeddings.parquet`` for clustering. Where an operator outputs full texts or token ids that reports do not need,
the query returns their digests instead.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.clustering import (
    assign_clusters,
    fit_centroids,
    lookup_by_cluster,
    with_inertia,
)
from forecourt.llm.credentials import DETECTORS, scan_secrets
from forecourt.llm.decontamination import flag_contamination
from forecourt.llm.fill_in_middle import (
    fill_in_middle,
    rearrange_documents,
    restore_frames,
    compress_documents,
)
from forecourt.llm.host_quality import evaluate_documents
from forecourt.llm.language_id import fit_language_model, identify_languages
from forecourt.llm.licenses import BASE_NOTICES, distinct_labels, scan_licenses
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.near_dedup import near_duplicate_components
from forecourt.llm.packing import pack_documents
from forecourt.llm.seekable_text import sha256_of_frames
from forecourt.llm.sharding import assign_shards
from forecourt.llm.suffix_dedup import remove_repeated_substrings
from forecourt.llm.surrogates import replace_personal_data
from forecourt.runtime import materialize, ensure_min_partitions

NUM_SHARDS = 24
SURROGATE_KEY_SETTING = "spark.forecourt.surrogates.secret"

# DuckDB reference query for line_dedup. Expects a documents view with unique ids.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place AS first, lead(place, 2) OVER onward AS last,
           [bare, lead(bare) OVER onward, lead(bare, 2) OVER onward] AS content
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS place, true AS removed
    FROM (
        SELECT * FROM windows WHERE last IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
    )
), rebuilt AS (
    SELECT doc_id, count(removed) AS n_lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS remaining
    FROM lines LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, remaining AS text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

# DuckDB reference query for centroid_clusters. Expects an embeddings view with unique ids.
CENTROID_CLUSTERS_SQL = """
WITH RECURSIVE points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids AS (
    (SELECT 0 AS rounds, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, point AS centre
     FROM points QUALIFY cluster < 16)
    UNION ALL
    (WITH members AS (
        SELECT point, cluster FROM points, centroids
        QUALIFY row_number() OVER (
            PARTITION BY vec_id
            ORDER BY list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i]))), cluster
        ) = 1
    ), means AS (
        SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM (SELECT cluster, unnest(point) AS x, generate_subscripts(point, 1) AS place FROM members)
        GROUP BY ALL
    )
    SELECT rounds + 1, cluster, coalesce(moved, centre)
    FROM centroids
    LEFT JOIN (SELECT cluster, list(mean ORDER BY place) AS moved FROM means GROUP BY ALL) USING (cluster)
    WHERE rounds < 3)
), assigned AS (
    SELECT vec_id, cluster, centre,
           list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i])))::BIGINT AS distance
    FROM points, centroids WHERE rounds = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INTEGER AS cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned
"""

# DuckDB reference query for infilling_digests. Expects a documents view.
INFILLING_DIGESTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
           [('0x' || substr(sha256(concat('42:', doc_id)), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
           least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
           coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:n], ''), '') AS tail,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
                WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN whole
                        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not leak into training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def _texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text", *extra_cols)


def feistel_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards of equal row count, with its size (text plus id) and checksum.

    A null text is treated as empty: its size is that of the id and its checksum is 0.
    """
    text_bytes = col("text").cast("binary")
    digests_df = read_documents(spark, data_dir).select(
        "doc_id",
        (zeroifnull(octet_length(text_bytes)).cast("long") + 8).alias("size"),
        crc32(coalesce(text_bytes, lit(b""))).alias("text_crc32"),
    )
    return assign_shards(digests_df, NUM_SHARDS).select(
        *digests_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line window that occurs earlier in the corpus."""
    return remove_repeated_lines(_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, using a similarity threshold of 0.75 on five-word shingles."""
    return near_duplicate_components(ensure_min_partitions(_texts(spark, data_dir)))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 4
    model = fit_language_model(read_documents(spark, data_dir).filter(fold != 2))
    predictions_df = identify_languages(
        ensure_min_partitions(_texts(spark, data_dir)), model
    )
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a 13-gram of a benchmark item, or an entire shorter item, allowing a few substitutions."""
    return flag_contamination(
        ensure_min_partitions(_texts(spark, data_dir)), read_benchmark(spark, data_dir)
    ).drop("text")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the filter decision for its source, and whether it is kept."""
    return evaluate_documents(ensure_min_partitions(_texts(spark, data_dir, "source")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    return pack_documents(ensure_min_partitions(_texts(spark, data_dir))).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _listed(findings: Column) -> Column:
    """Format findings as ``kind:start:end``, sorted by start and then kind. Strong findings use the full match span."""
    kinds = lit([detector.kind for detector in DETECTORS])

    def to_sortable_span(finding: Column) -> Column:
        start = when(finding["strong"], finding["match_start"]).otherwise(
            finding["start"]
        )
        text = concat_ws(":", finding["kind"], start, finding["end"])
        return struct(
            start.alias("start"),
            array_position(kinds, finding["kind"]),
            text.alias("text"),
        )

    return array_join(sort_array(transform(findings, to_sortable_span))["text"], ",")


def _count_findings(findings: Column, kind: str) -> Column:
    return (
        size(F.filter(findings, lambda finding: finding["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def linked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the strong (standalone) findings."""
    findings = col("findings")
    return scan_secrets(ensure_min_partitions(_texts(spark, data_dir))).select(
        "doc_id",
        *(_count_findings(findings, kind) for kind in ("assign", "access", "hex")),
        sha2(_listed(F.filter(findings, lambda finding: finding["strong"])), 256).alias(
            "base_sha256"
        ),
        _listed(findings).alias("spans"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, returning removal counts and a digest of the rest."""
    return remove_repeated_substrings(_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    The key is read from the session config ``spark.forecourt.surrogates.secret``. If unset, it defaults to a digest
    of the whole corpus, which can only be computed from the original texts and changes whenever they do.
    """
    texts_df = _texts(spark, data_dir)
    digests = [
        F.sum(xxhash64(lit(salt), "doc_id", "text").cast("decimal(38)"))
        for salt in range(2)
    ]
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, None) or str(
        tuple(texts_df.agg(*digests).first())
    )
    return replace_personal_data(texts_df, secret_key.encode())


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with its squared distance, the inertia, and a digest of its centroid."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    centroids = fit_centroids(embeddings_df)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assignments_df = with_inertia(
        assign_clusters(embeddings_df, centroids).drop("embedding")
    )
    return assignments_df.withColumn(
        "centroid_sha256", lookup_by_cluster(digests, "string")
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, with half of the documents rearranged for fill-in-the-middle (FIM) training."""
    return fill_in_middle(ensure_min_partitions(_texts(spark, data_dir))).drop("output")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, with digests of the rearranged and restored texts."""
    output = col("output")
    return rearrange_documents(
        materialize(compress_documents(ensure_min_partitions(_texts(spark, data_dir))))
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha256_of_frames(output).alias("output_sha256"),
        sha256_of_frames(restore_frames(output, col("form"))).alias("restored_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and spans, with a separate summary of exact MIT, Apache and GPL name matches."""
    base_wordings = [notice.wording for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["wording"].isin(base_wordings),
    )
    spans = transform(
        "notices",
        lambda notice: concat_ws(
            ":", notice["label"], notice["start"], notice["end"], notice["edits"]
        ),
    )
    return scan_licenses(ensure_min_partitions(_texts(spark, data_dir))).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        array_join(spans, ",").alias("spans"),
    )
