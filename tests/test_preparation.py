"""Tests for train/test splits, cross-validation folds and fitted preprocessing."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from lendframe.frames import create_small_dataframe
from lendframe.operators.preprocessing import Preprocessor, Scaler
from lendframe.operators.splitting import with_class_weights, with_folds, with_split
from lendframe.operators.statistics import describe
from lendframe.plans.features import application_features
from tests.support import collect_records

COLUMN_TYPES = {
    "age": "int",
    "gender": "string",
    "education": "string",
    "loan_amount": "double",
    "interest_rate": "double",
    "loan_type": "string",
    "is_secured": "boolean",
    "remark": "string",
}
DDL = "loan_id bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in COLUMN_TYPES.items()
)
TRAIN_ROWS = [
    (1, 30, "b", "PhD", 10.0, None, None, True, "x"),
    (2, 30, "B", "Master", 20.0, None, None, False, "y"),
    (3, 30, None, None, 1000.0, None, None, None, "z"),
]


def make_labelled_df(spark, size, default_every):
    return spark.range(size).selectExpr(
        "id AS loan_id", f"id % {default_every} = 1 AS is_default"
    )


@pytest.mark.parametrize(
    ("size", "default_every", "test_rows"),
    [(1013, 7, (174, 29)), (5, 2, (1, 0)), (8, 1, (2, 0))],
)
def test_stratified_split_has_exact_test_count_per_class(
    spark, size, default_every, test_rows
):
    counts = Counter(
        (row.split, row.is_default)
        for row in with_split(make_labelled_df(spark, size, default_every)).collect()
    )
    assert (counts["test", False], counts["test", True]) == test_rows
    assert counts.total() == size


def test_folds_are_balanced_shuffled_and_independent_of_partitioning(spark):
    loans_df = make_labelled_df(spark, 1013, 7)
    rows = collect_records(with_folds(loans_df), "loan_id")
    for label in (False, True):
        fold_sizes = Counter(row["fold"] for row in rows if row["is_default"] == label)
        assert set(fold_sizes) == set(range(5))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    assert {row["fold"] for row in rows[:50]} == set(range(5))
    assert (
        collect_records(
            with_folds(loans_df.repartition(3).sortWithinPartitions(F.desc("loan_id"))),
            "loan_id",
        )
        == rows
    )


def test_class_weight_is_one_for_single_class(spark):
    assert {
        row.class_weight
        for row in with_class_weights(make_labelled_df(spark, 8, 1)).collect()
    } == {1.0}


@pytest.fixture(scope="module")
def fitted(spark):
    return Preprocessor.fit(
        create_small_dataframe(spark, TRAIN_ROWS, DDL), COLUMN_TYPES
    )


def test_feature_layout_handles_constant_all_null_and_tied_columns(fitted):
    assert [tuple(position) for position in fitted.positions[:5]] == [
        ("age", "numeric", 0, 30, "standard", 30, 1),
        ("education", "ordinal", 1, 3, "none", 0, 1),
        ("loan_amount", "numeric", 0, 20, "robust", 20, 495),
        ("interest_rate", "numeric", 3, 0, "standard", 0, 1),
        ("is_secured", "numeric", 1, 0, "none", 0, 1),
    ]
    assert [position.feature for position in fitted.positions[5:]] == [
        *(
            f"{name}_is_missing"
            for name in (
                "gender",
                "education",
                "interest_rate",
                "loan_type",
                "is_secured",
            )
        ),
        *("gender_B", "gender_b", "loan_type_Unknown"),
    ]


def test_reloaded_preprocessor_applies_training_layout_to_new_rows(spark, fitted):
    reloaded = Preprocessor.from_document(json.loads(json.dumps(fitted.to_document())))
    assert reloaded == fitted
    new_df = create_small_dataframe(
        spark, [(9, None, None, "Diploma", 515.0, float("nan"), "Gold", True, "w")], DDL
    )
    assert collect_records(reloaded.transform(new_df)) == [
        {
            "loan_id": 9,
            "unscaled": [30, -1, 515, 0, 1, 1, 0, 1, 0, 0, 1, 0, 0],
            "scaled": [0, -1, 1, 0, 1, 1, 0, 1, 0, 0, 1, 0, 0],
            "unseen_categories": 1,
        }
    ]


def test_restricted_preprocessor_matches_fit_on_feature_subset(spark, fitted):
    feature_subset = {"age": "int", "loan_amount": "double"}
    train_df = create_small_dataframe(spark, TRAIN_ROWS, DDL)
    assert fitted.restricted_to(feature_subset) == Preprocessor.fit(
        train_df, feature_subset
    )
    assert fitted.restricted_to(feature_subset).transform(
        train_df
    ).first().unscaled == [30, 10]


def test_column_without_training_values_scales_to_null(spark):
    scaler = Scaler.fit(
        describe(
            create_small_dataframe(spark, TRAIN_ROWS, DDL), numbers=["interest_rate"]
        )
    )
    assert (
        scaler.transform(
            create_small_dataframe(spark, [[12.0]], "interest_rate double")
        )
        .first()
        .interest_rate
        is None
    )
