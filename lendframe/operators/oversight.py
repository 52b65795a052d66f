"""Checks on models and their inputs: fairness, swap set analysis, label leakage and training/serving skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.frames import materialize, create_small_dataframe
from lendframe.functions import bands
from lendframe.functions.bands import DEFAULT_THRESHOLD, FIXED_RISK_BANDS
from lendframe.functions.columns import to_column, alias_columns
from lendframe.functions.text import fill_null_category
from lendframe.operators import forms, metrics
from lendframe.operators.feature_tables import WITHHELD_FEATURES, with_customer
from lendframe.operators.joins import lookup_join
from lendframe.operators.ordering import key_ranges

GROUP_ATTRIBUTES = ("gender", "marital_status", "employment_type", "city_tier")
SKEW_TOLERANCE = 1e-9


def compute_decision_rates_by_group(
    scores: DataFrame, loans: DataFrame, customers: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute decline rate, recall and false decline rate per demographic group at each model version's threshold."""
    cases = metrics.get_labelled_scores(
        scores, with_customer(loans, customers, *GROUP_ATTRIBUTES)
    )
    thresholds = versions.select("model_version", "decision_threshold")
    groups = [
        F.struct(
            *alias_columns(attribute=F.lit(name), group_value=fill_null_category(name))
        )
        for name in GROUP_ATTRIBUTES
    ]
    return (
        lookup_join(
            cases,
            thresholds,
            "model_version",
            "left",
            row_id="loan_id",
            hot_keys_of=scores,
        )
        .withColumn(
            "is_declined",
            F.expr(
                f"probability >= coalesce(decision_threshold, {DEFAULT_THRESHOLD}D)"
            ),
        )
        .select(
            "model_version", F.inline(F.array(*groups)), "is_default", "is_declined"
        )
        .groupBy("model_version", "attribute", "group_value")
        .agg(
            *alias_columns(
                cases="count(*)",
                defaults="count_if(is_default)",
                declined="count_if(is_declined)",
                decline_rate="avg(int(is_declined))",
                recall="avg(int(is_declined)) FILTER (WHERE is_default)",
                false_decline_rate="avg(int(is_declined)) FILTER (WHERE NOT is_default)",
            )
        )
    )


def compute_swap_sets(
    scores: DataFrame, loans: DataFrame, champion: str, challenger: str
) -> DataFrame:
    """Summarize outcomes by champion and challenger risk category for labelled loans scored by both versions."""
    version = F.col("model_version")
    version_by_column = {
        "champion_category": champion,
        "challenger_category": challenger,
    }
    categories = {
        column: FIXED_RISK_BANDS.label(
            F.max_by("probability", F.when(version == name, F.col("score_id")))
        )
        for column, name in version_by_column.items()
    }
    swap_matrix = (
        scores.filter(version.isin(champion, challenger))
        .filter("probability BETWEEN 0 AND 1")
        .groupBy("loan_id")
        .agg(*alias_columns(**categories))
        .dropna()
        .join(loans.filter("is_default IS NOT NULL"), "loan_id")
        .groupBy(*version_by_column)
        .agg(
            *alias_columns(
                loans="count(*)",
                defaults="count_if(is_default)",
                exposure="sum(loan_amount)",
            )
        )
    )
    return swap_matrix.selectExpr(
        *version_by_column,
        "loans",
        "defaults",
        "defaults / loans AS default_rate",
        "loans / sum(loans) OVER () AS share",
        "exposure",
    )


def build_leakage_report(full_features: DataFrame) -> DataFrame:
    """Report the exclusion reason, per-class means and univariate AUC of each feature withheld from training."""
    withheld = [
        (name, reason) for reason, names in WITHHELD_FEATURES.items() for name in names
    ]
    casts_sql = ", ".join(f"double({name})" for name, _ in withheld)
    values = full_features.selectExpr(
        "is_default", f"posexplode(array({casts_sql})) AS (slot, value)"
    ).dropna()
    class_counts = materialize(
        metrics.count_classes_by_score(values, ["slot"], "value"), "leakage"
    )
    means = class_counts.groupBy("slot").agg(
        *alias_columns(
            cases="sum(positives + negatives)",
            default_mean="try_divide(sum(value * positives), sum(positives))",
            non_default_mean="try_divide(sum(value * negatives), sum(negatives))",
        )
    )
    feature_stats = means.join(
        metrics.compute_auc(
            class_counts, ["slot"], "value", key_ranges(class_counts, "slot", "value")
        ),
        "slot",
    )
    features = create_small_dataframe(
        full_features.sparkSession,
        [(index, *feature) for index, feature in enumerate(withheld)],
        "slot int, feature string, reason string",
    )
    return features.join(feature_stats, "slot", "left").selectExpr(
        "feature",
        "reason",
        "coalesce(cases, 0) AS loans",
        "default_mean",
        "non_default_mean",
        "auc_roc AS auc",
    )


def measure_training_serving_skew(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Measure skew on actual loans for features whose serving (form) and training definitions differ."""
    training_exprs = {
        "employment_stability_ratio": "employment_years / age",
        "income_per_dependent": "annual_income / greatest(dependents, 1)",
        "interest_to_principal_ratio": "double(emi_amount * loan_term_months - loan_amount) / loan_amount",
        "age_group": bands.AGE_GROUPS.rank(bands.age_group("age")),
        "term_bucket": bands.TERM_BUCKETS.rank(
            bands.TERM_BUCKETS.label("loan_term_months")
        ),
        "rate_tier": bands.RATE_TIERS.rank(bands.RATE_TIERS.label("interest_rate")),
    }
    serving_exprs = forms.affordability_inputs() | forms.band_inputs()
    form_double_columns = ["employment_years", "annual_income", "interest_rate"]
    feature_pairs = (
        with_customer(
            loans,
            customers,
            "age",
            "dependents",
            "annual_income",
            "years_employed AS employment_years",
        )
        .filter(
            "age > 0 AND loan_amount > 0 AND loan_term_months > 0 AND dependents >= 0"
        )
        .dropna(subset=[*form_double_columns, "emi_amount"])
        .withColumns({name: F.expr(f"double({name})") for name in form_double_columns})
        .select(
            *alias_columns(
                **{
                    f"trained_{name}": to_column(expr).cast("double")
                    for name, expr in training_exprs.items()
                }
            ),
            *alias_columns(
                **{
                    f"served_{name}": serving_exprs[name].cast("double")
                    for name in training_exprs
                }
            ),
        )
    )
    summaries = ", ".join(
        f"""struct(
            '{name}' AS feature, count(*) AS loans, count_if({abs_diff} > {SKEW_TOLERANCE}) AS differing,
            avg(trained_{name}) AS training_mean, avg(served_{name}) AS serving_mean,
            avg({abs_diff}) AS mean_gap, max({abs_diff}) AS max_gap)"""
        for name, abs_diff in (
            (name, f"abs(trained_{name} - served_{name})") for name in training_exprs
        )
    )
    return feature_pairs.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )
