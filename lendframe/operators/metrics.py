"""Binary classification metrics for loan default models.

Operators take *cases*: rows with ``probability``, ``is_default`` and non-null ``by`` columns that identify the model
or segment. Groups may be heavily skewed, so a group's cases are never sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendframe.functions.bands import DEFAULT_THRESHOLD, Bands
from lendframe.functions.columns import alias_columns
from lendframe.operators.ordering import key_ranges, with_running_totals

KS_GRADES = Bands(("Moderate", "Good"), (0.40,), limit_in_lower_band=True)
APPROXIMATE_SCORE_BINS = 10_000

CLASS_COUNTS = {
    "positives": "count_if(is_default)",
    "negatives": "count_if(NOT is_default)",
}

# Aggregates over the points of a curve. The ranking metrics are null unless both classes are present.
_AUC_SQL = "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives))"
_RANKING_METRICS = {
    "cases": "sum(positives + negatives)",
    "defaults": "sum(positives)",
    "auc_roc": _AUC_SQL,
    "auc_pr": "IF(sum(negatives) > 0, try_divide(sum(positives * (tp / (tp + fp))), sum(positives)), NULL)",
    "ks_statistic": "max(try_divide(double(tp) * fp_total - double(fp) * tp_total, double(tp_total) * fp_total))",
    "gini": f"2 * {_AUC_SQL} - 1",
}

# Metrics derived from the confusion counts tp, fp, fn and tn. Each is 0 when its denominator is 0.
CONFUSION_RATIOS = {
    "accuracy": "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0)",
    "precision": "coalesce(try_divide(tp, tp + fp), 0)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0)",
    "f1_score": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
}


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest probability for each model version and loan."""
    return scores.groupBy("model_version", "loan_id").agg(
        *alias_columns(probability="max_by(probability, score_id)")
    )


def get_labelled_scores(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Join each labelled loan to its latest valid score from each model version."""
    valid_scores = scores.filter("probability BETWEEN 0 AND 1")
    return get_latest_scores(valid_scores).join(
        loans.filter("is_default IS NOT NULL"), "loan_id"
    )


def count_classes_by_score(
    cases: DataFrame, by: Sequence[str], score_column: str = "probability"
) -> DataFrame:
    """Count the ``positives`` (defaults) and ``negatives`` at each distinct score."""
    return cases.groupBy(*by, score_column).agg(*alias_columns(**CLASS_COUNTS))


def _compute_cumulative_counts(
    cases: DataFrame, by: Sequence[str], ranges: Column | None
) -> DataFrame:
    """Compute cumulative ``tp`` and ``fp`` counts at or above each distinct probability, and their group totals."""
    ranges = key_ranges(cases, "probability") if ranges is None else ranges
    sums = {"tp": "positives", "fp": "negatives"}
    return with_running_totals(
        count_classes_by_score(cases, by),
        sums,
        by=by,
        order=[F.desc("probability")],
        ranges=-ranges,
    )


def compute_auc(
    class_counts: DataFrame, by: Sequence[str], score_column: str, ranges: Column
) -> DataFrame:
    """Compute exact ``auc_roc`` from ``count_classes_by_score`` output in one pass, without building the full curve.

    Each positive forms a concordant pair with the lower-scored negatives in its own score range and with all
    negatives in lower ranges. Ties count as half.
    """

    def count_concordant_pairs(
        ascending_window: WindowSpec, tied_pairs_sql: str
    ) -> Column:
        negatives_below = F.sum("negatives").over(ascending_window) - F.col("negatives")
        return F.expr("double(positives)") * negatives_below + F.expr(tied_pairs_sql)

    totals = alias_columns(
        positives="sum(positives)", negatives="sum(negatives)", wins="sum(wins)"
    )
    return (
        class_counts.withColumn("score_range", ranges)
        .withColumn(
            "wins",
            count_concordant_pairs(
                Window.partitionBy(*by, "score_range").orderBy(score_column),
                "positives / 2 * negatives",
            ),
        )
        .groupBy(*by, "score_range")
        .agg(*totals)
        .withColumn(
            "wins",
            count_concordant_pairs(
                Window.partitionBy(*by).orderBy("score_range"), "wins"
            ),
        )
        .groupBy(*by)
        .agg(
            *alias_columns(
                auc_roc="try_divide(sum(wins), double(sum(positives)) * sum(negatives))"
            )
        )
    )


def _summarize_curve(
    points: DataFrame, by: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Compute AUC, average precision, KS, Gini and any extra aggregates over each curve's points."""
    return points.groupBy(*by).agg(
        *alias_columns(**_RANKING_METRICS, **extra_aggregates)
    )


def compute_roc_curve(
    cases: DataFrame, by: Sequence[str], ranges: Column | None = None
) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct probability.

    ``ranges`` is the ``key_ranges`` expression for the probability. Pass it when it can be computed from a cheaper
    table than ``cases``.
    """
    return _compute_cumulative_counts(cases, by, ranges).selectExpr(
        *by,
        "probability AS cutoff",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        "tp / (tp + fp) AS precision",
    )


def evaluate(
    cases: DataFrame, by: Sequence[str], ranges: Column | None = None
) -> DataFrame:
    """Compute exact ranking metrics, the mean score, and confusion matrix metrics at ``DEFAULT_THRESHOLD``."""
    is_declined = f"probability >= {DEFAULT_THRESHOLD}D"
    summary = _summarize_curve(
        _compute_cumulative_counts(cases, by, ranges),
        by,
        mean_probability="sum(probability * (positives + negatives)) / sum(positives + negatives)",
        tp=f"sum(IF({is_declined}, positives, 0))",
        fp=f"sum(IF({is_declined}, negatives, 0))",
        fn=f"sum(IF({is_declined}, 0, positives))",
        tn=f"sum(IF({is_declined}, 0, negatives))",
    )
    return summary.select("*", *alias_columns(**CONFUSION_RATIOS))


def evaluate_approximately(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ranking metrics from a fixed-width score histogram. Scores in the same bin count as ties."""
    binned = cases.withColumn(
        "bin", F.expr(f"floor(probability * {APPROXIMATE_SCORE_BINS})")
    )
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(F.desc("bin"))
    points = count_classes_by_score(binned, by, "bin").select(
        "*",
        *alias_columns(
            tp=F.sum("positives").over(running_window),
            fp=F.sum("negatives").over(running_window),
            tp_total=F.sum("positives").over(group_window),
            fp_total=F.sum("negatives").over(group_window),
        ),
    )
    return _summarize_curve(points, by).select(
        *by, "cases", "defaults", "auc_roc", "gini", "ks_statistic"
    )


def build_leaderboard(model_metrics: DataFrame, model_column: str) -> DataFrame:
    """Grade models and rank them by AUC. Expects the output of ``evaluate`` with one row per model."""
    return model_metrics.select(
        model_column,
        *(
            "cases",
            "tp",
            "fp",
            "fn",
            "tn",
            *CONFUSION_RATIOS,
            "auc_roc",
            "auc_pr",
            "ks_statistic",
            "gini",
        ),
        *alias_columns(
            auc_stars="1 + int(auc_roc > 0.75D) + int(auc_roc > 0.85D)",
            ks_grade=KS_GRADES.label("ks_statistic"),
            model_rank=F.row_number().over(
                Window.orderBy(F.desc_nulls_last("auc_roc"), model_column)
            ),
        ),
    )


def compute_confusion_matrix(
    cases: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, treating probabilities at or above ``threshold`` as predicted defaults."""
    is_declined = f"probability >= {threshold!r}D"
    return cases.groupBy(*by).agg(
        *alias_columns(
            tp=f"count_if(is_default AND {is_declined})",
            fp=f"count_if(NOT is_default AND {is_declined})",
            fn=f"count_if(is_default AND NOT {is_declined})",
            tn=f"count_if(NOT is_default AND NOT {is_declined})",
        )
    )


def _with_report_rows(confusion_matrix: DataFrame) -> DataFrame:
    """Add ``report_rows``: per-class counts and metrics, followed by their macro and support-weighted averages."""
    metric_names = ("precision", "recall", "f1_score")

    def class_row_sql(
        label: str, true_positives: str, false_negatives: str, false_positives: str
    ) -> str:
        support = f"({true_positives} + {false_negatives})"
        predicted = f"({true_positives} + {false_positives})"
        return f"""struct(
            '{label}' AS row_label, {support} AS support, {predicted} AS predicted, {true_positives} AS correct,
            coalesce(try_divide({true_positives}, {predicted}), 0) AS precision,
            coalesce(try_divide({true_positives}, {support}), 0) AS recall,
            coalesce(try_divide(2 * {true_positives}, {predicted} + {support}), 0) AS f1_score)"""

    def average_row_sql(label: str, good_weight: str, bad_weight: str) -> str:
        means = [
            f"({good_weight} * good.{name} + {bad_weight} * bad.{name}) / ({good_weight} + {bad_weight}) AS {name}"
            for name in metric_names
        ]
        return f"""struct(
            '{label}' AS row_label, tp + fp + fn + tn AS support, tp + fp + fn + tn AS predicted, tp + tn AS correct,
            {", ".join(means)})"""

    averages = f"{average_row_sql('macro avg', '1', '1')}, {average_row_sql('weighted avg', 'good.support', 'bad.support')}"
    return confusion_matrix.withColumns(
        {
            "good": F.expr(class_row_sql("Non-Default", "tn", "fp", "fn")),
            "bad": F.expr(class_row_sql("Default", "tp", "fn", "fp")),
            "accuracy": F.expr(CONFUSION_RATIOS["accuracy"]),
        }
    ).withColumn("report_rows", F.expr(f"array(good, bad, {averages})"))


def build_classification_report(
    confusion_matrix: DataFrame, model_column: str
) -> DataFrame:
    """Return four rows per confusion matrix: one per class, the macro average and the weighted average."""
    return _with_report_rows(confusion_matrix).selectExpr(
        model_column, "inline_outer(report_rows)", "accuracy"
    )


def with_classification_text(
    confusion_matrix: DataFrame, model_column: str
) -> DataFrame:
    """Add a ``text`` column with the formatted classification report and confusion matrix."""
    lines = f"""array(
        'Classification report of ' || {model_column},
        '',
        format_string('%-20s%12s%12s%12s%14s', '', 'precision', 'recall', 'f1', 'support'),
        array_join(transform(report_rows, r -> format_string(
            '%-20s%12.4f%12.4f%12.4f%14d', r.row_label, r.precision, r.recall, r.f1_score, r.support)), '\\n'),
        format_string('%-20s%12.4f', 'accuracy', accuracy),
        '',
        format_string('%-20s%24s%24s', 'Confusion matrix', 'predicted Non-Default', 'predicted Default'),
        format_string('%-20s%24d%24d', 'actual Non-Default', tn, fp),
        format_string('%-20s%24d%24d', 'actual Default', fn, tp))"""
    return _with_report_rows(confusion_matrix).selectExpr(
        *confusion_matrix.columns, f"array_join({lines}, '\\n') AS text"
    )
