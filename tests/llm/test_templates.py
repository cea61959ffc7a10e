"""Tests that links from template deviations match those from full sets, and that comparison cells cover the required pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_set

from forecourt.llm import templates
from forecourt.llm.chosen_path import ChosenPathConfig
from forecourt.llm.templates import (
    compute_deviations,
    is_near_template,
    find_links_by_deviation,
    assign_comparison_cells,
)
from forecourt.runtime import create_local_table
from tests.llm.test_near_dedup import find_connected_components

MEMBERS_SCHEMA = "crowd long, set_id long, loose boolean"
SETS_SCHEMA = f"{MEMBERS_SCHEMA}, shingles array<long>"


@pytest.mark.parametrize("among_loose", [True, False])
def test_comparison_cells_pair_loose_members_within_their_group(spark, among_loose):
    members = [(set_id % 2, set_id, set_id % 3 == 0) for set_id in range(60)]
    cells_df = (
        assign_comparison_cells(
            create_local_table(spark, members, MEMBERS_SCHEMA), 4, among_loose
        )
        .groupBy("cell")
        .agg(collect_set("set_id"))
    )
    candidate_pairs = {
        pair for _, ids in cells_df.collect() for pair in combinations(sorted(ids), 2)
    }
    for (first_group, first_id, first_loose), (
        second_group,
        second_id,
        second_loose,
    ) in combinations(members, 2):
        if first_group != second_group:
            assert (first_id, second_id) not in candidate_pairs
        elif first_loose != second_loose or (first_loose and among_loose):
            assert (first_id, second_id) in candidate_pairs


def test_deviation_is_symmetric_difference_with_template(spark):
    sets = [(1, [1, 2, 3]), (1, [1, 2, 4]), (1, [1, 2]), (1, []), (2, [1]), (2, [5])]
    deviations_df = compute_deviations(
        create_local_table(
            spark,
            [(group, n, True, shingles) for n, (group, shingles) in enumerate(sets)],
            SETS_SCHEMA,
        )
    )
    assert [
        sorted(row.deviation) for row in deviations_df.orderBy("set_id").collect()
    ] == [[3], [4], [], [1, 2], [1], [5]]


def test_branching_finds_all_links_of_near_template_or_non_loose_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(templates, "_most_tiles", lambda trees: 0)
    rng = random.Random(5)

    def random_shingles(count):
        return [rng.getrandbits(64) - 2**63 for _ in range(count)]

    # Each pair has a Jaccard similarity at or just below 0.75. Its first set is near the template if it adds 53 shingles.
    template, rows, expected = random_shingles(250), [], []
    for pair_index in range(48):
        num_added = (53, 110)[pair_index % 2]
        is_linked = pair_index % 4 < 2
        first_loose, second_loose = [(True, True), (True, False), (False, True)][
            pair_index % 3
        ]
        first = template + random_shingles(num_added)
        second = first + random_shingles(len(first) // 3 + (not is_linked))
        rows += [
            (7, 2 * pair_index, first_loose, first),
            (7, 2 * pair_index + 1, second_loose, second),
        ]
        expected += [2 * pair_index, 2 * pair_index + (not is_linked)]
    sets_df = create_local_table(spark, rows, SETS_SCHEMA)
    config = ChosenPathConfig(node_size=4)
    assert compute_deviations(sets_df).filter(is_near_template(config)).count() == 24
    find_root = find_connected_components(
        find_links_by_deviation(sets_df, config).collect()
    )
    assert [find_root(row[1]) for row in rows] == expected
