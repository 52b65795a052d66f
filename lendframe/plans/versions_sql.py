"""DuckDB SQL equivalents of the jobs in ``versions``."""

from lendframe.plans.scoring_sql import VALID_FORMS, display_name, build_scoring_ctes
from lendframe.plans.shared_sql import VERSIONS

MODEL_VERSION_LIST = f"""
SELECT model_version, version_number, row_number() OVER (ORDER BY version_number, model_version)::INT AS list_position,
       coalesce(model_name, 'unknown') AS model_name, coalesce(auc_roc, 0) AS auc_roc,
       coalesce(f1_score, 0) AS f1_score,
       coalesce(feature_count, 0) AS feature_count, coalesce(dataset_size.train, 0) AS train_rows,
       coalesce(dataset_size.test, 0) AS test_rows, threshold AS decision_threshold, trained_at::DATE AS training_date,
       row_number() OVER (ORDER BY version_number DESC, model_version DESC) = 1 AS is_latest
FROM {VERSIONS}
"""

FEATURE_IMPORTANCE_RANKING = f"""
SELECT model_version, feature, {display_name("feature")} AS display_name, abs(weight) AS importance,
       abs(weight) / nullif(sum(abs(weight)) OVER (PARTITION BY model_version), 0) AS importance_normalized,
       row_number() OVER (PARTITION BY model_version ORDER BY abs(weight) DESC, feature_index)::INT AS importance_rank
FROM model_features
"""

_PARSEABLE_RUNS = """(
    FROM (
        SELECT * REPLACE (TRY_CAST(report AS JSON) AS report, TRY_CAST(threshold_report AS JSON) AS threshold_report)
        FROM training_reports
    ) WHERE json_type(report) = 'OBJECT'
)"""


def _metric_sql(name: str) -> str:
    return (
        f"(report -> 'model_details' -> model_name -> 'metrics' ->> '{name}')::DOUBLE"
    )


MODEL_DASHBOARD = f"""
SELECT run_id, model_name,
       row_number() OVER (PARTITION BY run_id ORDER BY {_metric_sql("auc_roc")} DESC NULLS LAST, model_name)::INT
           AS model_rank,
       {", ".join(f"{_metric_sql(name)} AS {name}" for name in ("auc_roc", "f1_score", "ks_statistic", "gini"))},
       model_name = coalesce(report ->> 'best_model', 'leafwise_boost') AS is_best,
       coalesce((report ->> 'best_auc_roc')::DOUBLE, 0) AS best_auc,
       if(is_best, json_extract_string(report -> 'model_details' -> model_name, '$.top_10_features[*].feature'), [])
           AS top_features
FROM (SELECT *, unnest(json_keys(report, '$.model_details')) AS model_name FROM {_PARSEABLE_RUNS})
"""

_RECORDED_METRICS = ("auc_roc", "auc_pr", "f1_score", "ks_statistic", "gini")

NEWLY_REGISTERED_VERSIONS = f"""
SELECT 'v' || ((SELECT coalesce(max(version_number), 0) FROM {VERSIONS}) + row_number() OVER (ORDER BY run_id, turn))
           AS model_version,
       run_id, model_name, {", ".join(f"coalesce({_metric_sql(name)}, 0) AS {name}" for name in _RECORDED_METRICS)},
       coalesce(if(turn = 1, (threshold_report ->> '$.optimal_threshold.threshold')::DOUBLE, NULL), 0.5)
           AS decision_threshold,
       coalesce(train_rows, 0) AS train_rows, coalesce(test_rows, 0) AS test_rows,
       coalesce(report ->> 'timestamp', '') AS report_timestamp
FROM (
    SELECT *, unnest(['leafwise_boost', 'depthwise_boost', 'logistic', 'early_stop_boost']) AS model_name,
           unnest([1, 2, 3, 4]) AS turn
    FROM {_PARSEABLE_RUNS}
) WHERE list_contains(saved_models, model_name)
"""

RESCORED_FORMS = f"""{build_scoring_ctes(VALID_FORMS, f"FROM {VERSIONS} ORDER BY version_number DESC LIMIT 2")}
SELECT form_id, a.model_version AS retired_version, b.model_version AS active_version, a.p AS old_probability,
       b.p AS new_probability, a.category AS old_category, b.category AS new_category,
       a.category != b.category AS changed
FROM scores a JOIN scores b USING (form_id) WHERE a.version_number > b.version_number
"""
