"""Traverse pagination chains of any length by following next-page links."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from forecourt.operators.joins import join_dimension, salted_join
from forecourt.runtime import materialize

# Sites with at most this many pages are traversed as an array in a single row. Larger ones use self-joins.
SMALL_SITE_PAGES = 200


def traverse_page_chains(pages: DataFrame) -> DataFrame:
    """Return the ``pages`` reachable from their site's seed URL, with their 1-based ``page_no`` in the chain.

    Expects one row per ``url``, with the ``seed_url`` at which its site's chain starts and a
    ``next_url`` on the same site. A chain ends when ``next_url`` is null, not in ``pages``, or already visited.
    """
    row_number = F.row_number().over(Window.partitionBy("seed_url").orderBy("url"))
    observation = Observation()
    # One page over the limit is enough to detect a large site, which keeps every group bounded in size.
    sites = materialize(
        pages.filter(col("seed_url").isNotNull())
        .select(
            "seed_url", struct(*pages.columns).alias("page"), row_number.alias("place")
        )
        .filter(col("place") <= SMALL_SITE_PAGES + 1)
        .groupBy("seed_url")
        .agg(
            collect_list("page").alias("pages"),
            (count("*") > SMALL_SITE_PAGES).alias("is_large"),
        )
        .observe(observation, count_if("is_large").alias("large_sites"))
    )
    small_site_chains = _traverse_in_arrays(sites.filter(~col("is_large")))
    if not observation.get["large_sites"]:
        return small_site_chains
    large_sites = sites.filter("is_large").select("seed_url")
    large_site_pages = materialize(
        join_dimension(pages, large_sites, ["seed_url"], ["url"], "inner")
    )
    return small_site_chains.unionByName(
        _traverse_by_pointer_doubling(large_site_pages)
    )


def _traverse_in_arrays(sites: DataFrame) -> DataFrame:
    def find_position(url: Column) -> Column:
        return array_position("urls", url).cast("int")

    def extend_path(path: Column, _: Column) -> Column:
        next_pos = get("links", element_at(path, -1) - 1)
        return when(
            (next_pos > 0) & ~array_contains(path, next_pos),
            array_append(path, next_pos),
        ).otherwise(path)

    path = aggregate("urls", array(find_position(col("seed_url"))), extend_path)
    return (
        sites.withColumn("urls", col("pages.url"))
        .withColumn("links", transform("pages.next_url", find_position))
        .select("pages", posexplode(array_remove(path, 0)).alias("steps", "place"))
        .select(
            element_at("pages", col("place")).alias("page"),
            (col("steps") + 1).alias("page_no"),
        )
        .select("page.*", "page_no")
    )


def _traverse_by_pointer_doubling(pages: DataFrame) -> DataFrame:
    """Number pages by pointer doubling: no task holds a whole chain, and a million pages take twenty joins.

    Invariant: the first ``stride`` pages of every chain are numbered and ``next_url`` points ``stride``
    pages ahead. Each self-join doubles both. The join is salted because many pages may link to the same one.
    """
    initial_page_no = when(col("url") == col("seed_url"), 1)
    links = materialize(
        pages.select("url", "next_url", initial_page_no.alias("page_no"))
    )
    stride = 1
    while not links.filter(col("page_no") == stride).isEmpty():
        successors = links.select(
            col("url").alias("next_url"), col("next_url").alias("beyond")
        )
        two_hop_links = salted_join(links, successors, ["next_url"], ["url"], "inner")
        pointer_update = struct(
            "url", col("beyond").alias("next_url"), lit(None).alias("page_no")
        )
        target_page_no = (col("page_no") + stride).alias("page_no")
        page_no_update = struct(
            col("next_url").alias("url"), lit(None).alias("next_url"), target_page_no
        )
        links = materialize(
            two_hop_links.select(inline(array(pointer_update, page_no_update)))
            .unionByName(links.drop("next_url").dropna(), allowMissingColumns=True)
            .groupBy("url")
            .agg(F.max("next_url").alias("next_url"), F.min("page_no").alias("page_no"))
        )
        stride *= 2
    return pages.join(links.drop("next_url").dropna(), "url")
