"""Test source mixing against hand-computed targets and curriculum schedules."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from lendframe.llm import jobs
from lendframe.llm.mixing import assign_schedules_round_robin, mix_sources, plan_mix
from tests.llm import support
from tests.llm.support import make_partitioned_df, collect_row_counts

SOURCE_DOCUMENTS_DDL = "doc_id long, text string, source string"
SCHEDULES_DDL = "source string, schedule array<double>"


def make_ten_word_documents(counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return [
        (doc_id, f"{doc_id} " * 10, source) for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_until_all_targets_are_within_caps(spark):
    docs = make_partitioned_df(
        spark,
        make_ten_word_documents({"Z": 5, "a": 100, "é": 40, None: 255}),
        SOURCE_DOCUMENTS_DDL,
    )
    plan = plan_mix(
        docs,
        assign_schedules_round_robin(docs, jobs.MIX_SCHEDULES),
        budget=1.5,
        max_repeats=2,
    ).collect()
    # The 6,000-word budget is weighted 3:1:2:3. Z is capped at 100 and é at 800; the remaining 5,100 are split 1:3.
    expected_targets = {"Z": 100, "a": 1275, "é": 800, None: 3825}
    assert {row.source: row.target for row in plan} == pytest.approx(expected_targets)
    for source, target in expected_targets.items():
        sampled_sizes = [
            row.size * len(row.positions) for row in plan if row.source == source
        ]
        assert abs(sum(sampled_sizes) - target) <= 5 and set(sampled_sizes) <= {10, 20}


def test_source_proportions_follow_curriculum_schedules(spark):
    docs = make_partitioned_df(
        spark,
        make_ten_word_documents({"rising": 400, "falling": 400, "unscheduled": 10}),
        SOURCE_DOCUMENTS_DDL,
    )
    schedules = make_partitioned_df(
        spark,
        [("rising", [0.0, 0.5, 1.0]), ("falling", [1.0, 0.5, 0.0])],
        SCHEDULES_DDL,
    )
    mix = mix_sources(docs, schedules).collect()
    assert len(mix) == 800
    for count, (row, rising_count) in enumerate(
        zip(mix, accumulate(row.source == "rising" for row in mix)), start=1
    ):
        assert abs(rising_count - 400 * (count / 800) ** 2) <= 1.5
        assert abs(row.position - 10 * count) <= 15


def test_mix_is_independent_of_partitioning_on_edge_cases(spark, without_broadcast):
    rows = [
        *[(1, "the same row", "hot")] * 5000,
        (2, None, "hot"),
        (3, " \n", "blank"),
        (None, "no\x0bid\xa0here", None),
        (4, "word " * 20_000, None),
    ]
    mixes = []
    for num_partitions in (1, 5):
        docs = support.with_conflicting_columns(
            make_partitioned_df(spark, rows, SOURCE_DOCUMENTS_DDL, num_partitions),
            "position",
            "size",
            "draw",
        )
        schedules = assign_schedules_round_robin(docs, [[1, 1]])
        mixes.append(
            mix_sources(
                docs, schedules, budget=1.2, max_repeats=2, position_column=None
            ).collect()
        )
    assert mixes[0] == mixes[1] and set(mixes[0]) <= set(docs.collect())

    plan = plan_mix(docs, schedules, budget=1.2, max_repeats=2)
    assert collect_row_counts(plan, "doc_id", "size") == {
        (1, 3): 5000,
        (2, 0): 1,
        (3, 0): 1,
        (None, 2): 1,
        (4, 20_000): 1,
    }
    planned_counts = Counter(
        row.doc_id for row in plan.collect() for _ in row.positions
    )
    assert (
        Counter(row.doc_id for row in mixes[0]) == planned_counts
        and planned_counts[1] == 7000
    )


def test_handles_empty_input(spark):
    docs = make_partitioned_df(spark, [], SOURCE_DOCUMENTS_DDL)
    assert (
        mix_sources(
            docs, assign_schedules_round_robin(docs, jobs.MIX_SCHEDULES)
        ).collect()
        == []
    )


def test_rejects_negative_schedule_weight(spark):
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(
            make_partitioned_df(spark, [(1, "word", "a")], SOURCE_DOCUMENTS_DDL),
            make_partitioned_df(spark, [("a", [1.0, -1.0])], SCHEDULES_DDL),
        )


def test_job_meets_source_targets_on_sample_documents(
    spark, data_dir, sample_documents
):
    result = {row.doc_id: row for row in jobs.source_mix(spark, data_dir).collect()}
    rows_by_source = defaultdict(list)
    for document in sample_documents:
        row = result[document["doc_id"]]
        assert row.size == len(document["text"].encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[document["source"]].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
    total_size = sum(row.size for row in result.values())
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * total_size
    )
