"""Tests for CSV I/O, keyed tables, and profile line and request parsing. All corrupted input is synthetic."""

import json
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lendframe.errors import SizeLimitError
from lendframe.frames import collect_bounded, create_small_dataframe
from lendframe.sources.csv_files import read_csv, write_csv
from lendframe.sources.keyed_table import KeyedTable
from lendframe.sources.profile_lines import parse_profile_lines
from lendframe.sources.requests import parse_requests
from lendframe.sources.schemas import CUSTOMER_UPDATES, LOANS, REQUESTS
from tests.odd_tables import FORM, EDGE_CASE_TEXTS, PROFILE_LINE
from tests.support import make_df, collect_records

EDGE_CASE_TEXT_STRATEGY = st.none() | st.text('",\\\r\n\t #\x00﻿a😀', max_size=6)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY),
        min_size=150,
        max_size=200,
    )
)
@example([(text, text) for text in [None, *EDGE_CASE_TEXTS, "x\n" * 40_000]])
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, pairs):
    ddl = "first string, place int, last string"
    path = str(tmp_path_factory.mktemp("csv") / "texts")
    df = create_small_dataframe(
        spark, [(first, index, last) for index, (first, last) in enumerate(pairs)], ddl
    )
    write_csv(df, path)
    assert collect_records(
        read_csv(spark, path, ddl, "texts"), "place"
    ) == collect_records(df, "place")


def test_csv_round_trip_preserves_typed_values(spark, tmp_path):
    rows = [
        {
            "loan_id": 1,
            "loan_amount": "-9999999999.99",
            "dti_ratio": "0.0001",
            "is_default": False,
        },
        {
            "loan_id": 2**63 - 1,
            "application_date": "2024-02-29",
            "created_at": "2024-03-10 02:30:00.000001",
        },
    ]
    write_csv(make_df(spark, LOANS, rows), f"{tmp_path}/loans")
    reloaded_df = read_csv(spark, f"{tmp_path}/loans", LOANS.ddl, "loans")
    assert collect_records(reloaded_df, "loan_id") == collect_records(
        make_df(spark, LOANS, rows), "loan_id"
    )


def test_keyed_table_upserts_compacts_and_ignores_replays(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ("key",), "key int, value string", max_changes=2
    )
    assert table.read().isEmpty()
    expected = {}
    for commit_number, updates in enumerate(
        [{1: "a", 2: "b"}, {2: "c"}, {2: None, 3: "d"}, {1: "e"}, {}]
    ):
        assert table.upsert(
            create_small_dataframe(spark, updates.items(), table.schema), commit_number
        )
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert not table.upsert(
        create_small_dataframe(spark, [(1, "stale")], table.schema), 2
    )
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "commit=0000000003",
        "commit=0000000004",
    }
    assert dict(table.read(before=2).collect()) == {1: "a", 2: "c"}
    assert [commit_dir[-1] for commit_dir in table.superseded_folders()] == [
        "0",
        "1",
        "2",
    ]


def test_interrupted_upsert_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",), "key int, value string")
    table.upsert(create_small_dataframe(spark, [(1, "a")], table.schema))
    create_small_dataframe(
        spark, [(1, "half"), (2, "written")], table.schema
    ).write.parquet(f"{tmp_path}/commit=0000000001")
    assert dict(table.read().collect()) == {1: "a"}
    table.upsert(create_small_dataframe(spark, [(1, "b")], table.schema), note="again")
    assert dict(table.read().collect()) == {1: "b"}
    assert table.last_commit() == {"number": 1, "is_full_copy": False, "note": "again"}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "numbers")


def test_request_fields_are_coerced_or_rejected(spark):
    def make_payload(field, raw):
        return json.dumps(FORM | {field: "?"}).replace('"?"', raw)

    valid = json.dumps(FORM)
    cases = [
        *(
            (make_payload("age", raw), "ok", [], 44)
            for raw in ("44", "44.0", '"44"', '"44.00"', "4.4e1")
        ),
        *(
            (make_payload("age", raw), "invalid", ["age"], None)
            for raw in ("44.5", '"4.4e1"', '"44\\n"', "1e999", "[44]")
        ),
        *(
            (make_payload("employment_years", raw), "ok", [], 35)
            for raw in ("0.00000001", "-0.0", "1E-3", '"007"')
        ),
        *(
            (make_payload("age", raw % ("0" * 18)), "invalid", ["age"], None)
            for raw in ("44.%s1", '"44.%s1"')
        ),
        (make_payload("dependents", "null"), "invalid", ["dependents"], None),
        (make_payload("dependents", "true"), "invalid", ["dependents"], None),
        (make_payload("gender", "1"), "invalid", ["gender"], None),
        (make_payload("gender", '""'), "ok", [], 35),
        (valid[:-1] + ', "age": 50, "_seal": {}}', "ok", [], 50),
        *(
            (text, "malformed", [], None)
            for text in (valid * 2, f"{valid},{valid}", valid + "]", f"[{valid}]", " ")
        ),
        (make_payload("age", "NaN"), "malformed", [], None),
    ]
    rows = [
        {"request_id": index, "payload": case[0]} for index, case in enumerate(cases)
    ]
    parsed = collect_records(
        parse_requests(make_df(spark, REQUESTS, rows)), "request_id"
    )
    assert [
        (row["payload"], row["status"], row["bad_fields"], row["age"]) for row in parsed
    ] == cases


def test_invalid_profile_lines_preserve_raw_text_and_report_bad_fields(spark):
    cases = [
        (PROFILE_LINE, "ok", None),
        (PROFILE_LINE + ",extra", "malformed", None),
        (PROFILE_LINE.replace("False", '"False'), "malformed", None),
        ("#" + PROFILE_LINE, "bad_type", ["age"]),
        (
            PROFILE_LINE.replace("Tarnavi", '"' + 'a"",' * 50_000 + '"'),
            "invalid",
            ["state"],
        ),
        (
            PROFILE_LINE.replace("41", "forty").replace("True", "yes"),
            "bad_type",
            ["age", "phone_verified"],
        ),
        (
            PROFILE_LINE.replace("41", "17").replace("Male", " Male"),
            "invalid",
            ["age", "gender"],
        ),
    ]
    rows = [
        {"update_id": index, "csv_line": case[0]} for index, case in enumerate(cases)
    ]
    parsed = collect_records(
        parse_profile_lines(make_df(spark, CUSTOMER_UPDATES, rows)), "update_id"
    )
    assert [
        (row["csv_line"], row["status"], row["bad_fields"]) for row in parsed
    ] == cases
