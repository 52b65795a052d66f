"""Work out which stored rows new deliveries change: customer profiles and the per-loan feature store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.frames import materialize
from lendframe.functions.columns import alias_columns
from lendframe.operators.joins import lookup_join
from lendframe.operators.repayments import deduplicate_postings
from lendframe.sources.schemas import PROFILE_FIELDS, get_field_names

# The feature store's running totals per customer and per loan. Each can be updated from itself and new rows alone.
BORROWER_TOTALS_DDL = "customer_id bigint, pull struct<bureau_pull_date: date, credit_id: bigint, credit_score: int>, total_loans bigint"
POSTING_TOTALS_DDL = (
    "loan_id bigint, postings bigint, late_payment_count bigint, max_dpd int"
)
STORE_DDL = (
    "loan_id bigint, customer_id bigint, credit_score int, total_loans bigint, "
    "postings bigint, late_payment_count bigint, max_dpd int, change string"
)
STORE_VALUE_COLUMNS = (
    "credit_score",
    "total_loans",
    "postings",
    "late_payment_count",
    "max_dpd",
)


def get_customer_upserts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The customer rows to upsert: each customer's newest valid update, if it is newer than what is stored.

    A stored row keeps the ``update_id`` it came from, so a tie in time ends the same way in any order of delivery.
    """
    profile = ", ".join([*get_field_names(PROFILE_FIELDS), "updated_at", "update_id"])
    winners = (
        updates.groupBy("customer_id")
        .agg(
            *alias_columns(
                winner=f"max_by(struct({profile}), struct(updated_at, update_id))"
            )
        )
        .select("customer_id", "winner.*")
    )
    # A left join would shuffle all customers. The semi-join can broadcast a small delivery instead.
    known = stored.join(winners, "customer_id", "left_semi").selectExpr(
        "customer_id",
        "change",
        "created_at",
        "updated_at AS stored_at",
        "update_id AS stored_id",
    )
    return (
        winners.join(known, "customer_id", "left")
        .filter(
            "stored_at IS NULL OR updated_at > stored_at OR (updated_at = stored_at AND update_id > stored_id)"
        )
        .selectExpr(
            "customer_id",
            *get_field_names(PROFILE_FIELDS),
            "created_at",
            "updated_at",
            "update_id",
            "IF(change != 'inserted', 'updated', 'inserted') AS change",
        )
    )


def filter_new_rows(delivered: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The delivered rows whose key is not stored. A small delivery is broadcast, so stored keys are not shuffled."""
    return delivered.join(
        stored.select(key).join(delivered, key, "left_semi"), key, "left_anti"
    )


def _merge_totals(
    stored: DataFrame | None, additions: DataFrame, key: str, **merge: str
) -> DataFrame:
    """New totals for the keys that ``additions`` touches; other stored rows are neither returned nor changed."""
    added = additions.groupBy(key).agg(*alias_columns(**merge))
    if stored is None:
        return added
    # Once written, its size is known: a small delivery is then broadcast, and the stored totals are not shuffled.
    added = materialize(added, "additions")
    return (
        added.unionByName(stored.join(added, key, "left_semi"))
        .groupBy(key)
        .agg(*alias_columns(**merge))
    )


def update_borrower_totals(
    stored: DataFrame | None, new_loans: DataFrame, new_pulls: DataFrame
) -> DataFrame:
    """The latest pull and the loan count of every customer with a new loan or pull."""
    additions = new_pulls.selectExpr(
        "customer_id",
        "struct(bureau_pull_date, credit_id, credit_score) AS pull",
        "0L AS total_loans",
    ).unionByName(
        new_loans.selectExpr("customer_id", "NULL AS pull", "1L AS total_loans")
    )
    return _merge_totals(
        stored,
        additions,
        "customer_id",
        pull="max(pull)",
        total_loans="sum(total_loans)",
    )


def update_posting_totals(
    stored: DataFrame | None, new_loans: DataFrame, new_postings: DataFrame
) -> DataFrame:
    """The posting counters of every loan that is new or has a new posting. Postings may arrive before their loan."""
    opened = new_loans.selectExpr(
        "loan_id", "0L AS postings", "0L AS late_payment_count", "NULL AS max_dpd"
    )
    posted = deduplicate_postings(
        new_postings, "loan_id", "is_late", "days_past_due"
    ).selectExpr(
        "loan_id",
        "1L AS postings",
        "bigint(is_late IS TRUE) AS late_payment_count",
        "days_past_due AS max_dpd",
    )
    return _merge_totals(
        stored,
        posted.unionByName(opened),
        "loan_id",
        postings="sum(postings)",
        late_payment_count="sum(late_payment_count)",
        max_dpd="max(max_dpd)",
    )


def get_store_inserts(
    new_loans: DataFrame, borrowers: DataFrame, posted: DataFrame
) -> DataFrame:
    """Store rows for loans seen for the first time, given the totals that their arrival touched."""
    loans = lookup_join(
        new_loans.select("loan_id", "customer_id"),
        borrowers,
        "customer_id",
        row_id="loan_id",
    )
    return (
        loans.join(posted, "loan_id")
        .withColumn("credit_score", F.col("pull.credit_score"))
        .selectExpr(
            "loan_id", "customer_id", *STORE_VALUE_COLUMNS, "'inserted' AS change"
        )
    )


def get_store_updates(
    store: DataFrame, changed_borrowers: DataFrame, changed_postings: DataFrame
) -> DataFrame:
    """The stored loans whose values the changed totals alter, with their new values."""
    stored_borrower = "struct(credit_score, total_loans)"
    stored_posted = "struct(postings, late_payment_count, max_dpd)"
    borrowers = changed_borrowers.selectExpr(
        "customer_id", "struct(pull.credit_score, total_loans) AS borrower"
    )
    return (
        lookup_join(store, borrowers, "customer_id", "left", row_id="loan_id")
        .join(
            changed_postings.selectExpr("loan_id", f"{stored_posted} AS posted"),
            "loan_id",
            "left",
        )
        .filter(f"borrower != {stored_borrower} OR posted != {stored_posted}")
        .selectExpr(
            "loan_id",
            "customer_id",
            f"coalesce(borrower, {stored_borrower}) AS borrower",
            f"coalesce(posted, {stored_posted}) AS posted",
        )
        .selectExpr(
            "loan_id", "customer_id", "borrower.*", "posted.*", "'updated' AS change"
        )
    )
