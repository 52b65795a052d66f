"""Point-in-time borrower features as of each loan's application date."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendframe.functions.columns import alias_columns
from lendframe.functions.numeric import safe_divide
from lendframe.operators import borrowers
from lendframe.operators.feature_tables import APPLICATION_FEATURES, with_loan_measures
from lendframe.operators.joins import lookup_join
from lendframe.operators.repayments import deduplicate_postings

# Treat every month as 31 days so that a 12-month lookback is a constant range offset.
_UNIFORM_CALENDAR_DAY_SQL = "(year(day) * 12 + month(day)) * 31 + dayofmonth(day)"
_UNIFORM_CALENDAR_DAYS_PER_YEAR = 12 * 31


def compute_borrower_state_at_application(
    loans: DataFrame, pulls: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each loan's latest bureau pull as of its application date, with prior loan and late payment totals.

    Avoids joining loans to individual earlier events. Events are pre-aggregated by customer and day, so the running
    totals process at most one row per calendar day, regardless of how many loans the customer has.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day_number")
    cumulative_window = customer_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def cumulative_sum(name: str, lag_days: int) -> Column:
        return F.coalesce(
            F.sum(name).over(
                customer_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            ),
            F.lit(0),
        )

    # Twelve months before 29 February is 28 February, so that date needs one extra day of lookback.
    loans_older_than_year = F.when(
        F.expr("month(day) = 2 AND dayofmonth(day) = 29"),
        cumulative_sum("loans", _UNIFORM_CALENDAR_DAYS_PER_YEAR + 2),
    ).otherwise(cumulative_sum("loans", _UNIFORM_CALENDAR_DAYS_PER_YEAR + 1))

    late_postings = postings.filter("is_late AND payment_date IS NOT NULL")
    late_payments = deduplicate_postings(
        late_postings, "customer_id", "payment_date AS day"
    )
    snapshots = (
        _aggregate_daily_events(loans, pulls, late_payments=late_payments)
        .withColumn("day_number", F.expr(_UNIFORM_CALENDAR_DAY_SQL))
        .select(
            "customer_id",
            "loans",
            *alias_columns(
                application_date="day",
                pull=F.max("pull").over(cumulative_window),
                prior_loans=cumulative_sum("loans", 1),
                prior_exposure=cumulative_sum("exposure", 1).cast("decimal(22,2)"),
                prior_loan_types=cumulative_sum("new_loan_types", 1),
                loans_last_12_months=cumulative_sum("loans", 1) - loans_older_than_year,
                prior_late_payments=cumulative_sum("late_payments", 1),
            ),
        )
        .filter("loans > 0")
    )
    applications = loans.select("loan_id", "customer_id", "application_date")
    return lookup_join(
        applications, snapshots, ["customer_id", "application_date"], row_id="loan_id"
    ).selectExpr(
        "loan_id",
        "pull.credit_id",
        "pull.credit_score",
        "prior_loans",
        "prior_exposure",
        "prior_loan_types",
        "loans_last_12_months",
        "prior_late_payments",
    )


def compute_point_in_time_features(
    customers: DataFrame, pulls: DataFrame, loans: DataFrame
) -> DataFrame:
    """Build training features from the latest bureau pull (``credit_id``) and loans on or before each application date."""
    cumulative_window = Window.partitionBy("customer_id").orderBy("day")
    snapshot_columns = alias_columns(
        application_date="day",
        credit_id=F.max("pull").over(cumulative_window)["credit_id"],
        total_loans=F.sum("loans").over(cumulative_window),
        total_exposure=F.sum("exposure").over(cumulative_window),
        loan_type_diversity=F.coalesce(
            F.sum("new_loan_types").over(cumulative_window), F.lit(0)
        ),
    )
    bureau_features = borrowers.compute_bureau_features(
        pulls.drop("bureau_pull_date", "created_at").distinct()
    )
    # Each customer has at most one snapshot per calendar day, so these two joins have no hot keys.
    snapshots = (
        _aggregate_daily_events(loans, pulls)
        .select("customer_id", "loans", *snapshot_columns)
        .filter("loans > 0")
        .join(borrowers.demographic_features(customers), "customer_id")
        .join(bureau_features, ["customer_id", "credit_id"], "left")
        .withColumn(
            "total_exposure_to_income", safe_divide("total_exposure", "annual_income")
        )
    )
    features = with_loan_measures(
        lookup_join(
            loans, snapshots, ["customer_id", "application_date"], row_id="loan_id"
        )
    )
    return features.select(
        "is_default", "loan_id", "application_date", "credit_id", *APPLICATION_FEATURES
    )


def _aggregate_daily_events(
    loans: DataFrame, pulls: DataFrame, **extra_events: DataFrame
) -> DataFrame:
    """Aggregate applications, bureau pulls and counts of ``extra_events`` to one row per customer and ``day``."""
    loans_by_type = loans.filter("loan_type IS NOT NULL").groupBy(
        "customer_id", "loan_type"
    )
    events = [
        loans.selectExpr(
            "customer_id",
            "application_date AS day",
            "1 AS loans",
            "loan_amount AS exposure",
        ),
        loans_by_type.agg(*alias_columns(day="min(application_date)")).selectExpr(
            "customer_id", "day", "1 AS new_loan_types"
        ),
        *[
            df.selectExpr("customer_id", "day", f"1 AS {name}")
            for name, df in extra_events.items()
        ],
        pulls.filter("bureau_pull_date IS NOT NULL").selectExpr(
            "customer_id",
            "bureau_pull_date AS day",
            "struct(bureau_pull_date, credit_id, credit_score) AS pull",
        ),
    ]
    sum_exprs = {
        name: f"sum({name})"
        for name in ("loans", "exposure", "new_loan_types", *extra_events)
    }
    all_events = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), events
    )
    return all_events.groupBy("customer_id", "day").agg(
        *alias_columns(**sum_exprs, pull="max(pull)")
    )
