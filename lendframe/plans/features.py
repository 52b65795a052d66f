"""Jobs that derive features and analyst views from the four lending tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendframe.frames import spread
from lendframe.operators import (
    borrowers,
    feature_tables,
    point_in_time,
    profiles,
    repayments,
)
from lendframe.operators.feature_tables import APPLICATION_TABLE_DDL, AS_OF
from lendframe.session import new_scratch_dir
from lendframe.sources import storage
from lendframe.sources.csv_files import read_csv, write_csv
from lendframe.sources.schemas import (
    CUSTOMERS,
    LENDING_TABLES,
    LOANS,
    REPAYMENTS,
    CREDIT_PULLS,
)
from lendframe.sources.tables import read_table, read_tables


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age, income, employment stability and verification features for each customer."""
    return borrowers.demographic_features(read_table(spark, data_dir, CUSTOMERS))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score tier, delinquency, utilisation, enquiry and thin-file features for each credit pull."""
    credit_pulls = read_table(spark, data_dir, CREDIT_PULLS).drop(
        "bureau_pull_date", "created_at"
    )
    return borrowers.compute_bureau_features(credit_pulls.distinct())


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount, term, pricing, collateral and affordability features for each loan with a matching customer."""
    return feature_tables.compute_loan_features(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS)
    )


def repayment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repayment history per loan: late, partial and missed payments, amounts and payment method."""
    return repayments.compute_repayment_features(
        read_table(spark, data_dir, REPAYMENTS)
    )


def recent_repayment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's delinquency over its last 3, 6 and 12 payments, its trend and its longest late streak."""
    return repayments.compute_recent_repayment_features(
        read_table(spark, data_dir, REPAYMENTS)
    )


def late_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all streaks of consecutive late installments and flag the longest for each loan."""
    return repayments.find_late_streaks(read_table(spark, data_dir, REPAYMENTS))


def customer_loan_features(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate loans per customer: count, defaults, exposure, product mix and recency relative to ``as_of``."""
    return borrowers.customer_loan_features(
        *read_tables(spark, data_dir, CUSTOMERS, LOANS), as_of
    )


def borrower_state_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the borrower's state as of each loan's application date, to avoid data leakage in training."""
    return point_in_time.compute_borrower_state_at_application(
        *read_tables(spark, data_dir, LOANS, CREDIT_PULLS, REPAYMENTS)
    )


def customer_latest_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to their latest credit pull and register the result as the view ``customer_latest_credit``."""
    view = borrowers.customer_latest_credit(
        *read_tables(spark, data_dir, CUSTOMERS, CREDIT_PULLS)
    )
    view.createOrReplaceTempView("customer_latest_credit")
    return view


def loan_customer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join loans to their customer and latest credit pull, and register the view ``loan_customer_context``."""
    view = feature_tables.loan_customer_context(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS, CREDIT_PULLS)
    )
    view.createOrReplaceTempView("loan_customer_context")
    return view


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training table from the lending tables without writing it."""
    return feature_tables.compute_application_features(
        *read_tables(spark, data_dir, CUSTOMERS, CREDIT_PULLS, LOANS)
    )


def build_application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the training table: label, loan ID and the 45 features available at application time.

    Writes ``application_features/`` (CSV) and ``application_features.json``, a summary of its size, default rate
    and missing values. Returns the table read back from the CSV files.
    """
    output_dir = output_dir or new_scratch_dir(spark, "features")
    write_csv(
        spread(application_features(spark, data_dir)),
        f"{output_dir}/application_features",
    )
    published_df = read_application_features(spark, output_dir)
    _write_summary(published_df, output_dir)
    return published_df


def publish_application_features(stored: DataFrame, output_dir: str) -> None:
    """Write the files of ``build_application_features`` from a table that is stored already."""
    write_csv(stored, f"{output_dir}/application_features")
    _write_summary(stored, output_dir)


def _write_summary(features: DataFrame, output_dir: str) -> None:
    summary = profiles.summarize_feature_table(features).first().asDict(recursive=True)
    storage.write_json(
        features.sparkSession, f"{output_dir}/application_features.json", summary
    )


def read_application_features(spark: SparkSession, features_dir: str) -> DataFrame:
    """The table that ``build_application_features`` published in this folder."""
    description = "the published feature table (run build_application_features first)"
    return read_csv(
        spark,
        f"{features_dir}/application_features",
        APPLICATION_TABLE_DDL,
        description,
    )


def feature_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training table before publishing: size, default rate and missing values."""
    return profiles.summarize_feature_table(application_features(spark, data_dir))


def build_full_features(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the label, loan ID and all 68 features, including repayment behaviour. For monitoring, not training."""
    return feature_tables.full_features(
        *read_tables(spark, data_dir, *LENDING_TABLES), as_of
    )


def register_views(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> list[str]:
    """Register the lending tables and all feature tables as temporary views and return the view names."""
    views = {table.name: read_table(spark, data_dir, table) for table in LENDING_TABLES}
    for job in (
        customer_latest_credit,
        loan_customer_context,
        demographic_features,
        bureau_features,
        loan_features,
        repayment_features,
        recent_repayment_features,
        application_features,
    ):
        views[job.__name__] = job(spark, data_dir)
    views["customer_loan_features"] = customer_loan_features(
        spark, data_dir, as_of=as_of
    )
    views["full_features"] = build_full_features(spark, data_dir, as_of=as_of)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)
