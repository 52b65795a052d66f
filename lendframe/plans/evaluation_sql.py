"""DuckDB reference queries for the jobs in ``evaluation``."""

from lendframe.operators.feature_tables import WITHHELD_FEATURES
from lendframe.plans.features_sql import FULL_FEATURE_TABLE
from lendframe.plans.shared_sql import union_all

_LABELLED_SCORES = """(
    SELECT model_version, probability, l.* FROM model_scores JOIN loan_applications l USING (loan_id)
    WHERE NOT isnan(probability) AND probability BETWEEN 0 AND 1 AND is_default IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_version, loan_id ORDER BY score_id DESC) = 1
)"""

_CONFUSION_COUNTS = """
count(*) FILTER (is_default AND probability >= threshold) AS tp,
count(*) FILTER (NOT is_default AND probability >= threshold) AS fp,
count(*) FILTER (is_default AND probability < threshold) AS fn,
count(*) FILTER (NOT is_default AND probability < threshold) AS tn
"""
_CONFUSION_AT_DEFAULT_THRESHOLD = f"(SELECT model_version, {_CONFUSION_COUNTS} FROM (SELECT *, 0.5 AS threshold FROM {_LABELLED_SCORES}) GROUP BY 1)"


def _ranked_scores_sql(scores_sql: str, partition_by: str) -> str:
    """Return SQL adding each row's mean rank, the defaults and non-defaults at or above its score, and totals p, n."""
    return f"""(
        SELECT *, rank() OVER rising + (count(*) OVER (PARTITION BY {partition_by}, probability) - 1) / 2 AS mean_rank,
               count(*) FILTER (is_default) OVER falling AS tp, count(*) FILTER (NOT is_default) OVER falling AS fp,
               nullif(count(*) FILTER (is_default) OVER (PARTITION BY {partition_by}), 0) AS p,
               nullif(count(*) FILTER (NOT is_default) OVER (PARTITION BY {partition_by}), 0) AS n
        FROM {scores_sql}
        WINDOW rising AS (PARTITION BY {partition_by} ORDER BY probability),
               falling AS (PARTITION BY {partition_by} ORDER BY probability DESC)
    )"""


_AUC = "(sum(mean_rank) FILTER (is_default) - max(p) * (max(p) + 1) / 2) / (max(p) * max(n))"
_KS = "max((tp * n - fp * p) / (p * n))"

ROC_CURVE = f"""
SELECT DISTINCT model_version, probability AS cutoff, tp, fp, tp / p AS tpr, fp / n AS fpr,
       tp / (tp + fp) AS "precision"
FROM {_ranked_scores_sql(_LABELLED_SCORES, "model_version")}
"""

MODEL_LEADERBOARD = f"""
SELECT model_version, tp + fp + fn + tn AS cases, tp, fp, fn, tn, (tp + tn) / cases AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score, auc_roc, auc_pr, ks_statistic, 2 * auc_roc - 1 AS gini,
       CASE WHEN auc_roc > 0.85 THEN 3 WHEN auc_roc > 0.75 THEN 2 WHEN auc_roc IS NOT NULL THEN 1 END AS auc_stars,
       CASE WHEN ks_statistic > 0.40 THEN 'Good' WHEN ks_statistic IS NOT NULL THEN 'Moderate' END AS ks_grade,
       row_number() OVER (ORDER BY auc_roc DESC NULLS LAST, model_version)::INT AS model_rank
FROM {_CONFUSION_AT_DEFAULT_THRESHOLD} JOIN (
    SELECT model_version, {_AUC} AS auc_roc, avg(tp / (tp + fp)) FILTER (is_default AND n > 0) AS auc_pr,
           {_KS} AS ks_statistic
    FROM {_ranked_scores_sql(_LABELLED_SCORES, "model_version")} GROUP BY 1
) USING (model_version)
"""

_MONTHLY_LABELLED_SCORES = f"(SELECT *, date_trunc('month', application_date)::DATE AS application_month FROM {_LABELLED_SCORES})"

MONTHLY_MODEL_PERFORMANCE = f"""
SELECT model_version, application_month, count(*) AS cases, count(*) FILTER (is_default) AS defaults,
       avg(is_default::INT) AS default_rate, avg(probability) AS mean_probability,
       {_AUC} AS auc_roc, {_KS} AS ks_statistic
FROM {_ranked_scores_sql(_MONTHLY_LABELLED_SCORES, "model_version, application_month")} GROUP BY 1, 2
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT *, correct / greatest(predicted, 1) AS "precision", correct / greatest(support, 1) AS recall,
           2 * correct / greatest(predicted + support, 1) AS f1_score,
           sum(correct) OVER (PARTITION BY model_version) / sum(support) OVER (PARTITION BY model_version) AS accuracy
    FROM (
        SELECT model_version, 'Default' AS row_label, tp + fn AS support, tp + fp AS predicted, tp AS correct
        FROM {_CONFUSION_AT_DEFAULT_THRESHOLD}
        UNION ALL SELECT model_version, 'Non-Default', tn + fp, tn + fn, tn FROM {_CONFUSION_AT_DEFAULT_THRESHOLD}
    )
)
FROM classes
UNION ALL
SELECT model_version, average, sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT,
       sum(w * "precision") / sum(w), sum(w * recall) / sum(w), sum(w * f1_score) / sum(w), max(accuracy)
FROM (SELECT *, 'macro avg' AS average, 1 AS w FROM classes UNION ALL SELECT *, 'weighted avg', support FROM classes)
GROUP BY 1, 2
"""


def _sweep(group_by: str) -> str:
    return f"""(
        SELECT {group_by}, threshold_pct::INT AS threshold_pct, threshold, {_CONFUSION_COUNTS},
               100000 * fn + 10000 * fp AS total_cost, total_cost / 1e6 AS cost_millions,
               tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
               2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
        FROM (
            SELECT *, threshold_pct / 100 AS threshold FROM (
                SELECT model_version, coalesce(loan_type, 'Unknown') AS loan_type, probability, is_default,
                       unnest(range(5, 96)) AS threshold_pct
                FROM {_LABELLED_SCORES})
        ) GROUP BY {group_by}, threshold_pct, threshold
    )"""


THRESHOLD_SWEEP = f"SELECT * FROM {_sweep('model_version')}"

CHEAPEST_THRESHOLDS = f"""
WITH sweep AS {_sweep("model_version")}
SELECT model_version, s.tp + s.fp + s.fn + s.tn AS cases, s.threshold, s.total_cost, s.fn, s.fp, s."precision",
       s.recall, s.f1, b.total_cost AS base_cost, b.fn AS base_fn, b.fp AS base_fp, b."precision" AS base_precision,
       b.recall AS base_recall, b.f1 AS base_f1, base_cost - s.total_cost AS savings,
       100 * savings / greatest(base_cost, 1) AS savings_pct
FROM sweep s JOIN (FROM sweep WHERE threshold_pct = 50) b USING (model_version)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY s.total_cost, s.threshold) = 1
"""

COST_RATIO_SENSITIVITY = f"""
SELECT *, 100 * (base_cost - total_cost) / greatest(base_cost, 1) AS savings_pct FROM (
    SELECT model_version, fp_cost, if(fp_cost = 0, 'infinity'::DOUBLE, 100000 / fp_cost) AS asymmetry_ratio, threshold,
           fn, fp, 100000 * fn + fp_cost * fp AS total_cost,
           max(if(threshold = 0.5, 100000 * fn + fp_cost * fp, 0)) OVER (PARTITION BY model_version, fp_cost)
               AS base_cost
    FROM (
        SELECT model_version, threshold, fn, fp, unnest([0, 5000, 10000, 20000, 50000, 100000]::BIGINT[]) AS fp_cost
        FROM {_sweep("model_version")}
    )
    QUALIFY row_number() OVER (PARTITION BY model_version, fp_cost ORDER BY total_cost, threshold) = 1
)
"""

SEGMENT_THRESHOLDS = f"""
WITH sweep AS {_sweep("model_version, loan_type")}
SELECT s.model_version, s.loan_type, s.tp + s.fp + s.fn + s.tn AS cases, s.tp + s.fn AS defaults, s.threshold,
       s.total_cost, o.threshold AS overall_threshold, o.total_cost AS cost_at_overall,
       o.total_cost - s.total_cost AS savings
FROM sweep s
JOIN (FROM sweep SEMI JOIN ({CHEAPEST_THRESHOLDS}) USING (model_version, threshold)) o USING (model_version, loan_type)
QUALIFY row_number() OVER (PARTITION BY s.model_version, s.loan_type ORDER BY s.total_cost, s.threshold) = 1
"""

DECISION_RATES_BY_GROUP = union_all(
    [
        f"""SELECT model_version, attribute, group_value, tp + fp + fn + tn AS cases, tp + fn AS defaults,
                   tp + fp AS declined, declined / cases AS decline_rate, tp / nullif(tp + fn, 0) AS recall,
                   fp / nullif(fp + tn, 0) AS false_decline_rate
            FROM (
                SELECT model_version, '{attribute}' AS attribute, coalesce({attribute}::VARCHAR, 'Unknown') AS group_value,
                       {_CONFUSION_COUNTS}
                FROM (
                    SELECT *, coalesce(decision_threshold, 0.5) AS threshold
                    FROM {_LABELLED_SCORES} JOIN customers USING (customer_id) LEFT JOIN model_versions USING (model_version)
                ) GROUP BY 1, 3
            )"""
        for attribute in ("gender", "marital_status", "employment_type", "city_tier")
    ]
)

CHAMPION_CHALLENGER_SWAPS = f"""
WITH banded AS (
    SELECT *, if(probability < 0.2, 'Low Risk', if(probability < 0.5, 'Medium Risk', 'High Risk')) AS category
    FROM {_LABELLED_SCORES}
)
SELECT a.category AS champion_category, b.category AS challenger_category, count(*) AS loans,
       count(*) FILTER (a.is_default) AS defaults, avg(a.is_default::INT) AS default_rate,
       count(*) / sum(count(*)) OVER () AS share, sum(a.loan_amount)::DECIMAL(22, 2) AS exposure
FROM banded a JOIN banded b USING (loan_id) WHERE a.model_version = 'v11' AND b.model_version = 'v12' GROUP BY 1, 2
"""


def _feature_leakage_sql(feature: str, reason: str) -> str:
    feature_values_sql = f"""(
        SELECT 1 AS everyone, is_default, {feature}::DOUBLE AS probability FROM features
        WHERE is_default IS NOT NULL AND {feature} IS NOT NULL
    )"""
    return f"""
        SELECT '{feature}' AS feature, '{reason}' AS reason, count(*) AS loans,
               avg(probability) FILTER (is_default) AS default_mean,
               avg(probability) FILTER (NOT is_default) AS non_default_mean, {_AUC} AS auc
        FROM {_ranked_scores_sql(feature_values_sql, "everyone")}
    """


LEAKAGE_REPORT = f"WITH features AS MATERIALIZED ({FULL_FEATURE_TABLE})\n" + union_all(
    [
        _feature_leakage_sql(feature, reason)
        for reason, features in WITHHELD_FEATURES.items()
        for feature in features
    ]
)

# Maps each feature to its (training, serving) SQL expressions.
_TRAINING_SERVING_EXPRESSIONS = {
    "employment_stability_ratio": (
        "years_employed::DOUBLE / age",
        "least(years_employed::DOUBLE / 10, 1)",
    ),
    "income_per_dependent": (
        "annual_income::DOUBLE / greatest(dependents, 1)",
        "annual_income::DOUBLE / (dependents + 1)",
    ),
    "interest_to_principal_ratio": (
        "(emi_amount::DOUBLE * loan_term_months - loan_amount) / loan_amount",
        "interest_rate::DOUBLE * loan_term_months / 1200",
    ),
    "age_group": (
        "if(age < 18, 4, len([x FOR x IN [25, 35, 50, 60] IF age > x]))",
        "len([x FOR x IN [25, 35, 50] IF age >= x])",
    ),
    "term_bucket": (
        "len([x FOR x IN [12, 60, 120] IF loan_term_months > x])",
        "len([x FOR x IN [12, 36] IF loan_term_months > x])",
    ),
    "rate_tier": (
        "len([x FOR x IN [10, 15, 20] IF interest_rate > x])",
        "len([x FOR x IN [10, 15, 20] IF interest_rate >= x])",
    ),
}

TRAINING_SERVING_SKEW = union_all(
    [
        f"""SELECT '{feature}' AS feature, count(*) AS loans, count(*) FILTER (abs(a - b) > 1e-9) AS differing,
                   avg(a) AS training_mean, avg(b) AS serving_mean, avg(abs(a - b)) AS mean_gap,
                   max(abs(a - b)) AS max_gap
            FROM (
                SELECT ({training_expr})::DOUBLE AS a, ({serving_expr})::DOUBLE AS b
                FROM loan_applications JOIN customers USING (customer_id)
                WHERE age > 0 AND loan_amount > 0 AND loan_term_months > 0 AND dependents >= 0
                  AND years_employed + annual_income + interest_rate + emi_amount IS NOT NULL
            )"""
        for feature, (
            training_expr,
            serving_expr,
        ) in _TRAINING_SERVING_EXPRESSIONS.items()
    ]
)
