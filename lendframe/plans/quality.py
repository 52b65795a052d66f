"""Jobs that validate and profile the lending tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from lendframe.frames import publish
from lendframe.operators import audits, integrity, profiles, rules
from lendframe.session import run_concurrently, new_scratch_dir
from lendframe.sources.schemas import (
    CUSTOMERS,
    LENDING_TABLES,
    LOANS,
    REPAYMENTS,
    CREDIT_PULLS,
    Table,
)
from lendframe.sources.tables import read_table, read_tables

# Skewed or frequently null columns whose quartiles are used for imputation and robust scaling.
QUARTILE_COLUMNS = {
    CUSTOMERS: ("annual_income", "years_employed"),
    CREDIT_PULLS: ("credit_score",),
    LOANS: ("loan_amount", "emi_amount", "interest_rate"),
    REPAYMENTS: ("amount_paid", "days_past_due"),
}


def _find_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: Table
) -> DataFrame:
    output_dir = output_dir or new_scratch_dir(spark, "rules")

    def validate_table(table: Table) -> DataFrame:
        validated_df = rules.validate_records(read_table(spark, data_dir, table), table)
        return rules.list_violations(
            publish(validated_df, f"{output_dir}/checked/{table.name}", "verdict"),
            table,
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(validate_table, table) for table in tables]),
    )


def borrower_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all validation rule violations for customers and credit pulls.

    Writes both tables to ``checked/``, partitioned into passed and quarantined records.
    """
    return _find_rule_violations(spark, data_dir, output_dir, CUSTOMERS, CREDIT_PULLS)


def loan_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all validation rule violations for loans and repayments.

    Writes both tables to ``checked/``, partitioned into passed and quarantined records.
    """
    return _find_rule_violations(spark, data_dir, output_dir, LOANS, REPAYMENTS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, installments and same-day credit pulls, and report whether their rows conflict."""
    duplicate_dfs = [
        integrity.find_duplicate_keys(read_table(spark, data_dir, table), table)
        for table in LENDING_TABLES
    ]
    return reduce(DataFrame.union, duplicate_dfs)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credit pulls, loans and repayments that reference a missing customer or loan, or another customer's loan."""
    return integrity.orphan_rows(*read_tables(spark, data_dir, *LENDING_TABLES))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in every column of the four raw lending tables."""
    profile_dfs = [
        profiles.profile_missing_values(read_table(spark, data_dir, table), table.name)
        for table in LENDING_TABLES
    ]
    return reduce(DataFrame.union, profile_dfs)


def class_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize class balance and the overlap in credit score and debt-to-income between defaults and other loans."""
    return profiles.summarize_class_overlap(
        *read_tables(spark, data_dir, LOANS, CREDIT_PULLS)
    )


def approximate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and quartiles of eight columns with mergeable sketches to profile very large tables quickly."""
    quartile_dfs = []
    for table, columns in QUARTILE_COLUMNS.items():
        deduplicated_df = rules.deduplicate_records(
            read_table(spark, data_dir, table).select(table.key, *columns), table
        )
        quartile_dfs.append(
            profiles.estimate_quartiles(deduplicated_df, table.name, columns)
        )
    return reduce(DataFrame.union, quartile_dfs)


def percentile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's percentile rank by income and by age, in the range [0, 1)."""
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return profiles.compute_percentile_ranks(
        customers_df, "customer_id", income_position="annual_income", age_position="age"
    )


def payment_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repayments whose stored days past due, late flag or partial flag contradicts their dates and amounts."""
    return audits.audit_payment_status(read_table(spark, data_dir, REPAYMENTS))


def loan_terms_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose stored installment, debt-to-income or loan-to-value is inconsistent with their terms."""
    return audits.audit_loan_terms(*read_tables(spark, data_dir, LOANS, CUSTOMERS))
