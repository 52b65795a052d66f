"""Tests for exact and approximate column statistics, using NumPy as the reference."""

import numpy as np
import pytest

from lendframe.errors import TrainingDataError
from lendframe.frames import create_small_dataframe
from lendframe.operators import profiles, statistics
from lendframe.operators.preprocessing import Imputer, OneHotEncoder
from lendframe.plans import quality
from tests.support import collect_by_key, collect_records, run_sql

NUM_ROWS = 4001
QUARTILES = (0.25, 0.5, 0.75)


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(5)
    values = {
        "heavy_tail": np.exp(rng.normal(10, 4, NUM_ROWS)),
        "mostly_zero": np.where(
            rng.random(NUM_ROWS) < 0.6, 0, rng.normal(size=NUM_ROWS)
        ),
        "few_values": rng.integers(-2, 3, NUM_ROWS).astype(float),
        "constant": np.full(NUM_ROWS, 0.1),
        "sparse": rng.normal(size=NUM_ROWS),
    }
    for column, missing_fraction in zip(
        values.values(), (0.1, 0, 0.3, 0.2, 0.7), strict=True
    ):
        column[rng.random(NUM_ROWS) < missing_fraction] = np.nan
    return values


@pytest.fixture(scope="module")
def frame(spark, columns):
    rows = np.column_stack(list(columns.values())).tolist()
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )


@pytest.mark.parametrize(
    "listable", [statistics.LISTABLE_VALUES, 30], ids=["listed", "narrowed"]
)
def test_statistics_are_exact_before_and_after_imputation(
    frame, columns, listable, monkeypatch
):
    monkeypatch.setattr(statistics, "LISTABLE_VALUES", listable)
    summaries = statistics.describe(
        frame, numbers=list(columns), with_quartiles=columns
    )
    for name, values in columns.items():
        summary, non_missing = summaries[name], values[~np.isnan(values)]
        assert (summary.count, summary.nulls) == (
            len(non_missing),
            NUM_ROWS - len(non_missing),
        )
        for imputed, expected in (
            (False, non_missing),
            (True, np.nan_to_num(values, nan=np.median(non_missing))),
        ):
            actual = [summary.quantile(quantile, imputed) for quantile in QUARTILES]
            assert actual == pytest.approx(np.quantile(expected, QUARTILES), rel=1e-14)
            assert summary.moments(imputed) == pytest.approx(
                (expected.mean(), expected.std())
            )
    assert summaries["constant"].moments(filled=True) == (0.1, 0)


def test_infinite_values_are_rejected(spark):
    with pytest.raises(TrainingDataError, match="amount"):
        statistics.describe(
            create_small_dataframe(spark, [[1.0], [np.inf]], "amount double"),
            numbers=["amount"],
        )


def test_high_cardinality_column_has_exact_mode_and_all_one_hot_categories(spark):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id < 2 THEN 'zz' WHEN id > 2 THEN string(id) END AS text"
    )
    summaries = statistics.describe(df, categories=["text"], with_values=["text"])
    assert Imputer.fit(summaries) == Imputer({"text": "zz"}, {"text": 1})
    assert OneHotEncoder.fit(summaries, ["text"]).categories == {
        "text": sorted(["zz", *map(str, range(3, 3000))])
    }


def assert_near_quartiles(row, values):
    assert row["value_count"] == len(values)
    for quantile, estimate in zip(
        QUARTILES, (row["q1"], row["median"], row["q3"]), strict=True
    ):
        assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
    assert row["spread"] == (row["q3"] - row["q1"] or 1)


def test_approximate_quartiles_of_edge_case_columns(spark):
    df = spark.range(0, 200_000, 1, 7).selectExpr(
        "id * id AS rising", "3 AS constant", "int(NULL) AS empty"
    )
    rows = collect_by_key(
        profiles.estimate_quartiles(df, "made_up", df.columns), "column_name"
    )
    assert_near_quartiles(rows["rising"], np.arange(200_000) ** 2)
    assert_near_quartiles(rows["constant"], np.full(200_000, 3))
    assert list(rows["empty"].values()) == [
        "made_up",
        "empty",
        0,
        None,
        None,
        None,
        None,
    ]


def test_approximate_quartiles_of_lending_tables(spark, data_dir):
    rows = collect_records(quality.approximate_quartiles(spark, data_dir))
    assert len(rows) == 8
    for row in rows:
        sql = f"SELECT {row['column_name']}::DOUBLE AS x FROM (SELECT DISTINCT * FROM {row['table_name']})"
        assert_near_quartiles(row, run_sql(sql, data_dir)["x"].drop_null().to_numpy())
