"""Integrity checks for the lending tables: duplicate keys, orphan rows and pre-load validation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lendframe.frames import materialize
from lendframe.functions.columns import alias_columns, matching_condition_names
from lendframe.functions.finance import stored_monthly_income, stored_utilization
from lendframe.operators import rules
from lendframe.operators.joins import lookup_join
from lendframe.sources.schemas import CUSTOMERS, LOANS, REPAYMENTS, CREDIT_PULLS, Table

# Unique keys other than the primary key, as (key name, ID column, SQL for the rest of the key).
BUSINESS_KEYS = {
    REPAYMENTS: [("installment", "loan_id", "string(installment_number)")],
    CREDIT_PULLS: [("daily_pull", "customer_id", "string(bureau_pull_date)")],
}

# The generated column added to each table at load time.
GENERATED_COLUMNS = {
    CUSTOMERS: ("monthly_income", stored_monthly_income),
    CREDIT_PULLS: ("credit_utilization", stored_utilization),
}

# Broadcasting this many keys uses tens of megabytes per executor.
MAX_BROADCAST_KEYS = 2_000_000


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return duplicate keys with total and distinct row counts; ``distinct_rows`` is 1 for exact duplicates."""
    key_structs = ", ".join(
        f"struct('{name}' AS key_name, {key_id} AS key_id, {detail} AS key_detail)"
        for name, key_id, detail in [
            ("primary", table.key, "''"),
            *BUSINESS_KEYS.get(table, []),
        ]
    )
    return (
        deduplicate_with_counts(df)
        .selectExpr(
            f"'{table.name}' AS table_name", f"inline(array({key_structs}))", "copies"
        )
        .filter("key_detail IS NOT NULL")
        .groupBy("table_name", "key_name", "key_id", "key_detail")
        .agg(*alias_columns(row_count="sum(copies)", distinct_rows="count(*)"))
        .filter("row_count > 1")
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).count().withColumnRenamed("count", "copies")


def orphan_rows(
    customers: DataFrame, credit_pulls: DataFrame, loans: DataFrame, postings: DataFrame
) -> DataFrame:
    """Find rows that reference a missing customer, a missing loan or another customer's loan."""

    def to_issue_rows(
        df: DataFrame, table: Table, problem: str, referenced_id: str
    ) -> DataFrame:
        return df.select(
            *alias_columns(
                table_name=f"'{table.name}'",
                row_id=table.key,
                problem=problem,
                referenced_id=referenced_id,
            )
        )

    customer_refs = [
        to_issue_rows(df, table, "'unknown_customer'", "customer_id")
        for df, table in (
            (credit_pulls, CREDIT_PULLS),
            (loans, LOANS),
            (postings, REPAYMENTS),
        )
    ]
    customer_ids = customers.selectExpr("customer_id AS referenced_id")
    customer_issues = lookup_join(
        reduce(DataFrame.union, customer_refs),
        customer_ids,
        "referenced_id",
        "left_anti",
        row_id="row_id",
    )

    loan_owners = loans.selectExpr("loan_id", "customer_id AS owner_id")
    loan_issues = to_issue_rows(
        lookup_join(
            postings, loan_owners, "loan_id", "left", row_id="repayment_id"
        ).filter("NOT owner_id <=> customer_id"),
        REPAYMENTS,
        "IF(owner_id IS NULL, 'unknown_loan', 'customer_mismatch')",
        "IF(owner_id IS NULL, loan_id, customer_id)",
    )
    return loan_issues.unionByName(customer_issues).distinct()


def validate_for_load(
    deduplicated: DataFrame, table: Table, loaded_parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Fill default values and add ``violations``, ``missing_parents`` and ``verdict`` to each row.

    Expects the output of ``deduplicate_with_counts``. Foreign keys are checked against the loaded parent tables, so
    rejecting a customer cascades to their loans and postings. The input is scanned again for each parent, so it should
    be cached. An unparseable record has its raw text in ``unreadable``, which is reported as its only violation.
    """
    df = filled = rules.with_defaults(deduplicated, table.fields)
    for parent, parent_df in loaded_parents.items():
        # Shuffle only the keys to find orphans. Full rows are shuffled only if there are too many keys to broadcast.
        orphan_keys = (
            filled.select(parent.key)
            .distinct()
            .join(parent_df, parent.key, "left_anti")
        )
        observation = Observation()
        orphan_keys = materialize(
            orphan_keys.observe(observation, *alias_columns(keys="count(*)")),
            "unknown-keys",
        )
        orphan_keys = orphan_keys.withColumn(f"not_in_{parent.name}", F.lit(True))
        if observation.get["keys"] <= MAX_BROADCAST_KEYS:
            df = df.join(F.broadcast(orphan_keys), parent.key, "left")
        else:
            df = materialize(
                lookup_join(df, orphan_keys, parent.key, "left", row_id=table.key),
                "linked",
            )
    missing_parents = matching_condition_names(
        **{
            parent.name: f"not_in_{parent.name} OR {parent.key} IS NULL"
            for parent in loaded_parents
        }
    )
    parse_error = F.expr(
        "array(struct(string(NULL) AS column_name, 'type' AS rule, unreadable AS bad_value))"
    )
    violations = F.when(
        F.col("unreadable").isNull(), rules.violations_column(table.fields)
    ).otherwise(parse_error)
    validated = df.select(
        *table.columns,
        "copies",
        *alias_columns(violations=violations, missing_parents=missing_parents),
    )
    return validated.withColumn(
        "verdict",
        rules.verdict_column("violations IS NULL AND size(missing_parents) = 0"),
    )


def get_loadable_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return the rows that passed ``validate_for_load``, adding the table's generated column if it has one."""
    valid_rows = rules.filter_passed(validated).selectExpr(*table.columns)
    if table not in GENERATED_COLUMNS:
        return valid_rows
    name, build_column = GENERATED_COLUMNS[table]
    return valid_rows.withColumn(name, build_column())
