"""Validate application forms and derive the inputs that the registered models expect from their 15 fields.

A form carries less information than the lending tables, so some values are assumed. Exported models also define several
inputs differently from the training table; ``oversight.measure_training_serving_skew`` measures that skew. Models
trained with this package use the same feature definitions for training and serving.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendframe.errors import RegistryError
from lendframe.functions.bands import (
    count_thresholds_exceeded,
    count_thresholds_reached,
)
from lendframe.functions.columns import to_column, format_sql_list
from lendframe.functions.finance import monthly_payment
from lendframe.functions.text import MISSING_SUFFIX
from lendframe.operators import rules
from lendframe.operators.borrowers import (
    with_bureau_measures,
    with_demographic_measures,
)
from lendframe.operators.feature_tables import with_loan_measures
from lendframe.operators.preprocessing import ONE_HOT_COLUMNS, Preprocessor
from lendframe.sources.schemas import (
    APPLICATION_FIELDS,
    FORM_EDUCATION_LEVELS,
    SECURED_LOAN_TYPES,
    Field,
    get_field_names,
)

# Band boundaries used to bucket form values.
AGE_LIMITS = (25, 35, 50)
CREDIT_SCORE_LIMITS = (580, 670, 740, 800)
UTILIZATION_LIMITS = (30, 50, 75)
TERM_LIMITS = (12, 36)
RATE_LIMITS = (10, 15, 20)

# Assumed values for inputs that the form does not collect.
ASSUMED_INPUTS = {
    "city_tier": 2,
    "verification_score": 3,
    "overdue_30_count": 0,
    "overdue_60_count": 0,
    "overdue_90_count": 0,
    "delinquency_severity_score": 0,
    "has_serious_delinquency": 0,
    "enquiries_last_6m": 1,
    "enquiry_velocity": 0.5,
}
ASSUMED_EXISTING_LOAN_AMOUNT = 100_000
ASSUMED_EDUCATION = "Bachelor"

# Maps the form's education levels to the values used in customer records.
EDUCATION_LEVEL_MAPPING = {
    "Below Secondary": "Other",
    "Secondary": "High School",
    "Higher Secondary": "High School",
}


def _is_valid_field_sql(field: Field) -> str:
    """Build a SQL predicate that checks a field is present and valid, and can be pushed down to Parquet scans."""
    if field.choices:
        return f"{field.name} IN {format_sql_list(field.choices)}"
    return f"{field.name} BETWEEN {field.limits[0]} AND {field.limits[1]}"


def _field_error_sql(field: Field) -> str:
    """Build a SQL expression that returns the error code for an invalid field."""
    name = field.name
    if field.choices:
        return f"IF({name} != '', 'invalid_choice', 'required')"
    return f"""CASE WHEN {name} IS NULL THEN 'required'
                    WHEN isnan({name}) OR abs(double({name})) = double('Infinity') THEN 'not_a_number'
                    WHEN {name} < {field.limits[0]} THEN 'too_low' ELSE 'too_high' END"""


_IS_VALID_FORM_SQL = " AND ".join(map(_is_valid_field_sql, APPLICATION_FIELDS))


def filter_valid_forms(forms: DataFrame) -> DataFrame:
    """Return the distinct forms whose fields are all present and valid."""
    return (
        forms.filter(_IS_VALID_FORM_SQL)
        .selectExpr("form_id", *get_field_names(APPLICATION_FIELDS))
        .distinct()
    )


def validate_forms(forms: DataFrame) -> DataFrame:
    """Deduplicate forms and add ``verdict`` and, for invalid forms, ``errors`` as (field_name, error) structs."""
    errors_sql = ", ".join(
        f"IF({_is_valid_field_sql(field)}, NULL, struct('{field.name}' AS field_name, {_field_error_sql(field)} AS error))"
        for field in APPLICATION_FIELDS
    )
    return forms.distinct().withColumns(
        {
            "errors": F.expr(
                f"IF({_IS_VALID_FORM_SQL}, NULL, array_compact(array({errors_sql})))"
            ),
            "verdict": rules.verdict_column(_IS_VALID_FORM_SQL),
        }
    )


def monthly_installment() -> Column:
    """Return the monthly installment of the requested loan, rounded to two decimal places."""
    return F.round(
        monthly_payment("loan_amount", "interest_rate", "loan_term_months"), 2
    )


def affordability_inputs() -> dict[str, Column]:
    """Return expressions for affordability ratios and estimated account features. Requires an ``emi_amount`` column."""
    formulas = {
        "dti_ratio": "emi_amount / (annual_income / 12)",
        "loan_to_income_ratio": "loan_amount / annual_income",
        "interest_to_principal_ratio": "interest_rate / 1200 * loan_term_months",
        "total_exposure_to_income": f"(loan_amount + {ASSUMED_EXISTING_LOAN_AMOUNT} * existing_loans) / annual_income",
        "income_per_dependent": "annual_income / (dependents + 1D)",
        "log_annual_income": "log1p(annual_income)",
        "log_loan_amount": "log1p(loan_amount)",
        "employment_stability_ratio": "least(employment_years / 10, 1)",
        "credit_history_length_months": "int(floor(employment_years * 12))",
        "total_accounts": "existing_loans + 2",
        "active_accounts": "existing_loans + 1",
        "active_account_ratio": "(existing_loans + 1) / (existing_loans + 2)",
        "loan_type_diversity": "least(existing_loans, 3)",
    }
    return {name: to_column(formula) for name, formula in formulas.items()}


def band_inputs() -> dict[str, Column]:
    """Return expressions for an application's zero-based band indices and binary flags."""
    when_clauses = " ".join(
        f"WHEN '{level}' THEN {code}"
        for code, level in enumerate(FORM_EDUCATION_LEVELS)
    )
    return {
        "age_group": count_thresholds_reached("age", AGE_LIMITS),
        "education": F.expr(
            f"CASE education {when_clauses} ELSE {FORM_EDUCATION_LEVELS.index(ASSUMED_EDUCATION)} END"
        ),
        "credit_score_tier": count_thresholds_reached(
            "credit_score", CREDIT_SCORE_LIMITS
        ),
        "utilization_bucket": count_thresholds_reached(
            "credit_utilization", UTILIZATION_LIMITS
        ),
        "term_bucket": count_thresholds_exceeded("loan_term_months", TERM_LIMITS),
        "rate_tier": count_thresholds_reached("interest_rate", RATE_LIMITS),
        "is_thin_file": F.expr("int(credit_score < 600 AND existing_loans <= 1)"),
        "is_secured": F.expr(
            f"int(loan_type IN {format_sql_list(SECURED_LOAN_TYPES)})"
        ),
    }


def with_model_inputs(applications: DataFrame, input_names: Sequence[str]) -> DataFrame:
    """Add ``emi_amount`` and ``features``, an unscaled array of an exported model's named inputs."""
    derived_inputs = affordability_inputs() | band_inputs()
    derived_inputs |= {
        "emi_to_income_ratio": derived_inputs["dti_ratio"],
        "total_loans": F.col("existing_loans"),
    }
    passthrough_columns = [
        "emi_amount",
        *(field.name for field in APPLICATION_FIELDS if field.limits),
    ]

    def resolve_input(name: str) -> Column:
        if name in derived_inputs:
            return derived_inputs[name]
        if name in passthrough_columns:
            return to_column(name)
        if name in ASSUMED_INPUTS or name.endswith(MISSING_SUFFIX):
            return F.lit(float(ASSUMED_INPUTS.get(name, 0)))
        for field in ONE_HOT_COLUMNS:
            if name.startswith(f"{field}_"):
                return (to_column(field) == name.removeprefix(f"{field}_")).cast(
                    "double"
                )
        raise RegistryError(
            f"The model input {name!r} cannot be derived from an application."
        )

    features = F.array(*map(resolve_input, input_names)).cast("array<double>")
    return applications.withColumn("emi_amount", monthly_installment()).withColumn(
        "features", features
    )


def with_trained_inputs(
    applications: DataFrame, preprocessor: Preprocessor
) -> DataFrame:
    """Add ``emi_amount`` and ``features`` for a model trained with ``preprocessor``.

    Each application is mapped to customer, bureau pull and loan columns, then run through the same feature pipeline
    as the training data.
    """
    with_installment = applications.drop("features").withColumn(
        "emi_amount", monthly_installment()
    )
    estimates = affordability_inputs()
    column_mapping = {
        "years_employed": "employment_years",
        "phone_verified": "true",
        "email_verified": "true",
        "current_balance": "credit_utilization",
        "total_credit_limit": "100",
        "enquiries_last_12m": F.lit(
            ASSUMED_INPUTS["enquiries_last_6m"] / ASSUMED_INPUTS["enquiry_velocity"]
        ),
        "is_secured": band_inputs()["is_secured"] == 1,
        "collateral_value": "double(NULL)",
        "ltv_ratio": "double(NULL)",
        "dti_ratio": F.least(estimates["dti_ratio"], F.lit(1.0)),
        "total_loans": "existing_loans + 1",
        "loan_type_diversity": F.greatest(estimates["loan_type_diversity"], F.lit(1)),
    }
    assumed = {name: F.lit(value) for name, value in ASSUMED_INPUTS.items()}
    records = (
        with_installment.withColumn("application", F.struct("*"))
        .withColumns(
            assumed
            | estimates
            | {name: to_column(value) for name, value in column_mapping.items()}
        )
        .replace(EDUCATION_LEVEL_MAPPING, subset=["education"])
    )
    features = with_loan_measures(
        with_bureau_measures(with_demographic_measures(records))
    )
    return preprocessor.transform(features).selectExpr(
        "application.*", "unscaled AS features"
    )
