"""DuckDB reference queries for the jobs in ``scoring``."""

from lendframe.plans.shared_sql import VERSIONS, union_all

# Maps each application field to (SQL type, allowed values or range, default for API requests).
_FIELDS = {
    "age": ("INT", (18, 70), None),
    "gender": ("VARCHAR", ("Male", "Female", "Other"), None),
    "education": (
        "VARCHAR",
        (
            "Below Secondary",
            "Secondary",
            "Higher Secondary",
            "Bachelor",
            "Master",
            "PhD",
        ),
        None,
    ),
    "marital_status": ("VARCHAR", ("Single", "Married", "Divorced", "Widowed"), None),
    "dependents": ("INT", (0, 10), 0),
    "employment_type": (
        "VARCHAR",
        ("Salaried", "Self-Employed", "Business", "Freelance", "Unemployed"),
        None,
    ),
    "employment_years": ("DOUBLE", (0, 40), None),
    "annual_income": ("DOUBLE", (50_000, 50_000_000), None),
    "credit_score": ("INT", (300, 900), None),
    "credit_utilization": ("DOUBLE", (0, 100), 40),
    "existing_loans": ("INT", (0, 20), 1),
    "loan_type": (
        "VARCHAR",
        ("Personal", "Home", "Auto", "Education", "Business", "Credit Card", "Gold"),
        None,
    ),
    "loan_amount": ("DOUBLE", (10_000, 50_000_000), None),
    "loan_term_months": ("INT", (3, 360), 36),
    "interest_rate": ("DOUBLE", (1, 40), 12),
}


def _form_error_sql(name: str, data_type: str, allowed: tuple) -> str:
    if data_type == "VARCHAR":
        return f"""CASE WHEN coalesce({name}, '') = '' THEN 'required'
                        WHEN {name} NOT IN {allowed} THEN 'invalid_choice' END"""
    return f"""CASE WHEN {name} IS NULL THEN 'required' WHEN NOT isfinite({name}::DOUBLE) THEN 'not_a_number'
                    WHEN {name} < {allowed[0]} THEN 'too_low' WHEN {name} > {allowed[1]} THEN 'too_high' END"""


_FIELD_CHECKS = union_all(
    [
        f"""SELECT DISTINCT form_id, '{name}' AS field_name, {_form_error_sql(name, data_type, allowed)} AS error
            FROM application_forms"""
        for name, (data_type, allowed, _) in _FIELDS.items()
    ]
)

FORM_VALIDATION_ERRORS = f"""
SELECT *, count(*) OVER (PARTITION BY form_id)::INT AS form_errors FROM ({_FIELD_CHECKS}) WHERE error IS NOT NULL
"""

VALID_FORMS = f"(SELECT DISTINCT * FROM application_forms ANTI JOIN ({FORM_VALIDATION_ERRORS}) USING (form_id))"


def _request_value_sql(
    name: str, data_type: str, allowed: tuple, default: int | None
) -> str:
    json_type = f"json_type(body, '$.{name}')"
    text = f"json_extract_string(body, '$.{name}')"
    if data_type == "VARCHAR":
        return f"if({json_type} = 'VARCHAR', {text}, NULL) AS {name}"
    number = f"TRY_CAST({text} AS DOUBLE)"
    is_number = rf"""({json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR {json_type} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?'))"""
    integer_check = f"{number} = floor({number})" if data_type == "INT" else "true"
    return f"""CASE WHEN {json_type} IS NULL THEN {"NULL" if default is None else default}
                    WHEN {is_number} AND {integer_check} AND {number} BETWEEN {allowed[0]} AND {allowed[1]} THEN {number}
               END::{data_type} AS {name}"""


PARSED_API_REQUESTS = f"""
WITH bodies AS (
    SELECT DISTINCT request_id, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', payload, NULL) AS body
    FROM api_requests
), typed AS (SELECT *, {", ".join(_request_value_sql(name, *field) for name, field in _FIELDS.items())} FROM bodies),
checked AS (
    SELECT *, {" || ".join(f"if({name} IS NULL, ['{name}'], [])" for name in sorted(_FIELDS))} AS bad FROM typed
)
SELECT request_id, if(body IS NULL, 'malformed', if(len(bad) > 0, 'invalid', 'ok')) AS status,
       if(body IS NULL, [], bad) AS bad_fields,
       {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in _FIELDS)}
FROM checked
"""

ACCEPTED_REQUESTS = f"(SELECT *, request_id AS form_id FROM ({PARSED_API_REQUESTS}) WHERE status = 'ok')"


def _affordability_sql(forms: str) -> str:
    return f"""
        SELECT form_id, round(p * r * pow(1 + r, n) / (pow(1 + r, n) - 1), 2) AS emi_amount,
               emi_amount / (y / 12) AS dti_ratio, p / y AS loan_to_income_ratio, r * n AS interest_to_principal_ratio,
               (p + 100000 * e) / y AS total_exposure_to_income, y / (dependents + 1) AS income_per_dependent,
               ln(1 + y) AS log_annual_income, ln(1 + p) AS log_loan_amount,
               least(employment_years / 10, 1) AS employment_stability_ratio,
               floor(employment_years * 12)::INT AS credit_history_length_months, e + 2 AS total_accounts,
               e + 1 AS active_accounts, (e + 1) / (e + 2) AS active_account_ratio, least(e, 3) AS loan_type_diversity
        FROM (
            SELECT *, loan_amount AS p, interest_rate / 1200 AS r, loan_term_months AS n, annual_income AS y,
                   existing_loans AS e
            FROM {forms})
    """


def _bucket_codes_sql(forms: str) -> str:
    return f"""
        SELECT form_id, len([x FOR x IN [25, 35, 50] IF age >= x])::INT AS age_group,
               coalesce(list_position({list(_FIELDS["education"][1])}, education) - 1, 3) AS education,
               len([x FOR x IN [580, 670, 740, 800] IF credit_score >= x])::INT AS credit_score_tier,
               len([x FOR x IN [30, 50, 75] IF credit_utilization >= x])::INT AS utilization_bucket,
               len([x FOR x IN [12, 36] IF loan_term_months > x])::INT AS term_bucket,
               len([x FOR x IN [10, 15, 20] IF interest_rate >= x])::INT AS rate_tier,
               (credit_score < 600 AND existing_loans <= 1)::INT AS is_thin_file,
               (loan_type IN ('Home', 'Auto', 'Gold'))::INT AS is_secured
        FROM {forms}
    """


FORM_AFFORDABILITY = _affordability_sql(VALID_FORMS)
FORM_BUCKET_CODES = _bucket_codes_sql(VALID_FORMS)


def display_name(feature: str) -> str:
    """Build a SQL expression that formats a feature name for display."""

    def title_case_sql(text: str) -> str:
        words = rf"regexp_extract_all(replace({text}, '_', ' '), '\pL+|\PL+')"
        return f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], '')"

    prefix = f"regexp_extract({feature}, '^(gender|marital_status|employment_type|loan_type)_', 1)"
    return f"""CASE WHEN ends_with({feature}, '_is_missing') THEN {title_case_sql(f"{feature}[:-12]")} || ' (Missing)'
                    WHEN {prefix} != '' THEN {title_case_sql(prefix)} || ': ' || {feature}[length({prefix}) + 2:]
                    ELSE {title_case_sql(feature)} END"""


def build_scoring_ctes(forms: str, versions: str) -> str:
    """Build the scoring CTEs: ``inputs`` has one row per form and feature, ``scores`` one per form and model version."""
    return f"""
    WITH RECURSIVE forms AS MATERIALIZED {forms}, versions AS MATERIALIZED ({versions}),
    given AS (
        UNPIVOT (
            SELECT form_id, COLUMNS(* EXCLUDE form_id)::DOUBLE FROM (
                SELECT a.*, b.* EXCLUDE (form_id), age, dependents, annual_income, credit_score, credit_utilization,
                       loan_amount, loan_term_months, interest_rate, dti_ratio AS emi_to_income_ratio,
                       existing_loans AS total_loans, 2 AS city_tier, 3 AS verification_score, 1 AS enquiries_last_6m,
                       0.5 AS enquiry_velocity
                FROM forms JOIN ({_affordability_sql("forms")}) a USING (form_id)
                JOIN ({_bucket_codes_sql("forms")}) b USING (form_id))
        ) ON COLUMNS(* EXCLUDE form_id) INTO NAME feature VALUE x
    ), chosen AS (
        SELECT form_id, unnest(['gender_' || gender, 'marital_status_' || marital_status,
                                'employment_type_' || employment_type, 'loan_type_' || loan_type]) AS feature, 1 AS hot
        FROM forms
    ), inputs AS MATERIALIZED (
        SELECT form_id, feature_index, feature, coalesce(x, hot, 0) AS x
        FROM (
            SELECT form_id, unnest((SELECT list(DISTINCT struct_pack(feature_index, feature)) FROM model_features),
                                   recursive := true)
            FROM forms)
        LEFT JOIN given USING (form_id, feature) LEFT JOIN chosen USING (form_id, feature)
    ), nodes AS MATERIALIZED (FROM model_trees SEMI JOIN versions USING (model_version)),
    visits AS (
        SELECT form_id,
               unnest((SELECT list(struct_pack(model_version, tree_no, node_no)) FROM nodes WHERE node_no = 0),
                      recursive := true)
        FROM forms
        UNION ALL
        SELECT form_id, model_version, tree_no, if(x <= split_value, left_node, right_node)
        FROM visits JOIN nodes USING (model_version, tree_no, node_no) JOIN inputs USING (form_id, feature_index)
    ), linear_terms AS (
        SELECT form_id, model_version, feature_index, weight * (x - center) / spread AS term,
               weight * (x - train_mean) / spread AS contribution
        FROM inputs JOIN model_features USING (feature_index)
        WHERE model_version IN (SELECT model_version FROM versions EXCEPT SELECT model_version FROM nodes)
    ), scores AS (
        SELECT form_id, v.*, 1 / (1 + exp(-intercept - total)) AS p, x AS emi,
               if(p < 0.4 * threshold, 'Low Risk', if(p < threshold, 'Medium Risk', 'High Risk')) AS category
        FROM (
            SELECT form_id, model_version, sum(term) AS total FROM linear_terms GROUP BY 1, 2
            UNION ALL
            SELECT form_id, model_version, sum(leaf_value)
            FROM visits JOIN nodes USING (model_version, tree_no, node_no) WHERE left_node < 0 GROUP BY 1, 2
        ) JOIN versions v USING (model_version) JOIN (FROM inputs WHERE feature = 'emi_amount') USING (form_id)
    )"""


# Compute exact Shapley values from the definition: for each leaf, enumerate all subsets of its path's split features.
_REASON_CTES = f""",
paths AS (
    SELECT tree_no, node_no AS leaf, leaf_value, node_no, cover, 0 AS feature_index, 0::DOUBLE AS split_value,
           true AS goes_left, 1::DOUBLE AS share
    FROM nodes WHERE left_node < 0
    UNION ALL
    SELECT p.tree_no, leaf, p.leaf_value, n.node_no, n.cover, n.feature_index, n.split_value, n.left_node = p.node_no,
           p.cover / n.cover
    FROM paths p JOIN nodes n ON n.tree_no = p.tree_no AND p.node_no IN (n.left_node, n.right_node)
), tests AS (
    SELECT form_id, tree_no, leaf, leaf_value, feature_index, product(share) AS share,
           bool_and((x <= split_value) = goes_left)::INT AS passes,
           row_number() OVER (PARTITION BY form_id, tree_no, leaf) - 1 AS bit,
           count(*) OVER (PARTITION BY form_id, tree_no, leaf) AS tested
    FROM paths JOIN inputs USING (feature_index) GROUP BY 1, 2, 3, 4, 5
), subsets AS (
    SELECT *, (subset >> bit) & 1 = 1 AS is_known, bit_count(subset) AS known,
           leaf_value * product(if(is_known, passes, share)) OVER (PARTITION BY form_id, tree_no, leaf, subset) AS worth
    FROM (SELECT *, unnest(range(1 << tested)) AS subset FROM tests)
), contributions AS (
    SELECT form_id, feature_index, contribution FROM linear_terms
    UNION ALL
    SELECT form_id, feature_index,
           sum(worth * (passes / share - 1) * gamma(known + 1) * gamma(tested - known) / gamma(tested + 1))
    FROM subsets WHERE NOT is_known GROUP BY 1, 2
), reasons AS (
    SELECT form_id,
           row_number() OVER (PARTITION BY form_id ORDER BY abs(contribution) DESC, feature_index)::INT AS reason_rank,
           feature, {display_name("feature")} AS display_name, x AS feature_value, contribution,
           if(contribution > 0, 'increases_risk', 'decreases_risk') AS direction,
           round(100 * sqrt(abs(contribution) / max(abs(contribution)) OVER (PARTITION BY form_id)), 2) AS impact_pct
    FROM contributions JOIN inputs USING (form_id, feature_index) WHERE abs(contribution) > 0.001
)"""

LATEST_VERSION = f"FROM {VERSIONS} ORDER BY version_number DESC LIMIT 1"
_LATEST_LOGISTIC = f"FROM {VERSIONS} WHERE model_name = 'logistic' ORDER BY version_number DESC LIMIT 1"
_V11_SCORING_CTES = build_scoring_ctes(
    VALID_FORMS, f"FROM {VERSIONS} WHERE model_version = 'v11'"
)
_V12_SCORING_CTES = build_scoring_ctes(
    VALID_FORMS, f"FROM {VERSIONS} WHERE model_version = 'v12'"
)
_ACTION = """CASE risk_category WHEN 'Low Risk' THEN 'Auto-Approve' WHEN 'Medium Risk' THEN 'Manual Review'
                                WHEN 'High Risk' THEN 'Decline / Escalate' END"""

FORM_FEATURE_VECTOR = f"""{_V11_SCORING_CTES}
SELECT form_id, list(x ORDER BY feature_index) AS features FROM inputs GROUP BY 1
"""

LINEAR_EXPLANATIONS = (
    f"{_V11_SCORING_CTES} {_REASON_CTES} SELECT * FROM reasons WHERE reason_rank <= 10"
)
TREE_EXPLANATIONS = (
    f"{_V12_SCORING_CTES} {_REASON_CTES} SELECT * FROM reasons WHERE reason_rank <= 10"
)

IMPORTANCE_EXPLANATIONS = f"""{_V12_SCORING_CTES}
SELECT form_id, reason_rank, feature, x AS feature_value, importance, 'risk_factor' AS direction, impact_pct
FROM inputs JOIN (
    SELECT feature, abs(weight) AS importance, round(100 * abs(weight) / sum(abs(weight)) OVER (), 2) AS impact_pct,
           row_number() OVER (ORDER BY abs(weight) DESC, feature_index)::INT AS reason_rank
    FROM model_features WHERE model_version = 'v12'
) USING (feature) WHERE reason_rank <= 10 AND importance > 0
"""

SCORED_FORMS = f"""{build_scoring_ctes(VALID_FORMS, _LATEST_LOGISTIC)} {_REASON_CTES}
SELECT form_id, model_version, round(100 * p, 2) AS probability, p AS probability_raw,
       if(p < 0.2, 'Low Risk', if(p < 0.5, 'Medium Risk', 'High Risk')) AS risk_category,
       {_ACTION} AS recommended_action, emi, coalesce(top, []) AS top_features
FROM scores
LEFT JOIN (SELECT form_id, list(feature ORDER BY reason_rank)[:10] AS top FROM reasons GROUP BY 1) USING (form_id)
"""

API_RESPONSES = f"""{build_scoring_ctes(ACCEPTED_REQUESTS, LATEST_VERSION)} {_REASON_CTES}
SELECT form_id AS request_id, 'scored' AS status, model_version, coalesce(model_name, 'unknown') AS model_name,
       round(100 * p, 2) AS probability, round(p, 6) AS probability_raw, threshold, category AS risk_category,
       {_ACTION} AS recommended_action, emi, coalesce(top, []) AS top_features
FROM scores LEFT JOIN (
    SELECT form_id,
           list(struct_pack(feature := display_name, impact := impact_pct, direction) ORDER BY reason_rank)[:5] AS top
    FROM reasons GROUP BY 1
) USING (form_id)
UNION ALL BY NAME
SELECT DISTINCT request_id, 'rejected' AS status FROM api_requests WHERE request_id NOT IN (SELECT form_id FROM forms)
"""

DECLINE_REASONS = f"""{_V11_SCORING_CTES}
SELECT loan_type, if(contribution > 0.001, feature, 'none') AS main_reason, count(*) AS forms,
       count(*) / sum(count(*)) OVER (PARTITION BY loan_type) AS share, avg(p) AS mean_probability,
       avg(contribution) AS mean_contribution, sum(loan_amount) AS amount_requested
FROM (FROM linear_terms QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY contribution DESC, feature_index) = 1)
JOIN inputs USING (form_id, feature_index) JOIN scores USING (form_id) JOIN forms USING (form_id)
WHERE p >= 0.5 GROUP BY 1, 2
"""

RISK_BASED_PRICES = f"""
SELECT form_id, base_rate, offered_rate,
       round(loan_amount * r * pow(1 + r, loan_term_months) / (pow(1 + r, loan_term_months) - 1), 2) AS offered_emi,
       offered_rate > interest_rate AS above_request, loan_type IN ('Home', 'Auto', 'Gold') AS is_secured
FROM (
    SELECT *, CASE loan_type WHEN 'Home' THEN 8.5 WHEN 'Auto' THEN 10 WHEN 'Gold' THEN 9 WHEN 'Education' THEN 10.5
                             ELSE 17 END::DECIMAL(5, 2) AS base_rate,
           greatest(5, least(36, round(base_rate + (700 - credit_score) * 0.005, 2)))::DECIMAL(5, 2) AS offered_rate,
           offered_rate::DOUBLE / 1200 AS r
    FROM {VALID_FORMS}
)
"""
