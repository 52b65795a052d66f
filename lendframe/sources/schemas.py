"""Source table schemas: columns, types, constraints and defaults.

Constraints are not enforced at the source. ``lendframe.operators.rules`` builds validation checks from them.
"""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition with its constraints and default. ``limits`` are inclusive."""

    name: str
    type: str
    required: bool = False
    positive: bool = False
    limits: tuple[int, int] | None = None
    choices: tuple[str, ...] = ()
    max_length: int | None = None
    default: str | int | bool | None = None


def to_ddl(fields: Iterable[Field]) -> str:
    """Return the fields as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def get_field_names(fields: Iterable[Field]) -> list[str]:
    """Return the field names in order."""
    return [field.name for field in fields]


@dataclass(frozen=True)
class Table:
    """A table definition keyed by its first column. ``has_copies`` means the source may deliver duplicate records."""

    name: str
    fields: tuple[Field, ...]
    has_copies: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return get_field_names(self.fields)

    @property
    def ddl(self) -> str:
        return to_ddl(self.fields)


# The allowed values of the categorical columns.
GENDERS = ("Male", "Female", "Other")
MARITAL_STATUSES = ("Single", "Married", "Divorced", "Widowed")
EDUCATION_LEVELS = ("High School", "Bachelor", "Master", "PhD", "Other")
FORM_EDUCATION_LEVELS = (
    "Below Secondary",
    "Secondary",
    "Higher Secondary",
    "Bachelor",
    "Master",
    "PhD",
)
EMPLOYMENT_TYPES = ("Salaried", "Self-Employed", "Business", "Freelance", "Unemployed")
LOAN_TYPES = (
    "Personal",
    "Home",
    "Auto",
    "Education",
    "Business",
    "Credit Card",
    "Gold",
)
SECURED_LOAN_TYPES = ("Home", "Auto", "Gold")
LOAN_STATUSES = (
    "Pending",
    "Approved",
    "Rejected",
    "Disbursed",
    "Active",
    "Closed",
    "Written-Off",
)
DISBURSED_STATUSES = ("Disbursed", "Active", "Closed", "Written-Off")
RISK_GRADES = ("A", "B", "C", "D", "E", "F")
PAYMENT_METHODS = ("Auto-Debit", "UPI", "NEFT", "Cash", "Cheque", "Other")

TERM_LIMITS = (3, 360)

PROFILE_FIELDS = (
    Field("age", "int", required=True, limits=(18, 80)),
    Field("gender", "string", choices=GENDERS),
    Field("marital_status", "string", choices=MARITAL_STATUSES),
    Field("dependents", "int", limits=(0, 10), default=0),
    Field("education", "string", choices=EDUCATION_LEVELS),
    Field("employment_type", "string", choices=EMPLOYMENT_TYPES),
    Field("years_employed", "decimal(4,1)", default=0),
    Field("annual_income", "decimal(12,2)", required=True),
    Field("city_tier", "int", limits=(1, 3)),
    Field("state", "string", max_length=50),
    Field("phone_verified", "boolean", default=False),
    Field("email_verified", "boolean", default=False),
)

# Applicant-provided fields, with the form's validation limits. The defaults apply to API requests only.
APPLICATION_FIELDS = (
    Field("age", "int", limits=(18, 70)),
    Field("gender", "string", choices=GENDERS),
    Field("education", "string", choices=FORM_EDUCATION_LEVELS),
    Field("marital_status", "string", choices=MARITAL_STATUSES),
    Field("dependents", "int", limits=(0, 10), default=0),
    Field("employment_type", "string", choices=EMPLOYMENT_TYPES),
    Field("employment_years", "double", limits=(0, 40)),
    Field("annual_income", "double", limits=(50_000, 50_000_000)),
    Field("credit_score", "int", limits=(300, 900)),
    Field("credit_utilization", "double", limits=(0, 100), default=40),
    Field("existing_loans", "int", limits=(0, 20), default=1),
    Field("loan_type", "string", choices=LOAN_TYPES),
    Field("loan_amount", "double", limits=(10_000, 50_000_000)),
    Field("loan_term_months", "int", limits=TERM_LIMITS, default=36),
    Field("interest_rate", "double", limits=(1, 40), default=12),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", "bigint"),
        *PROFILE_FIELDS,
        Field("created_at", "timestamp_ntz"),
        Field("updated_at", "timestamp_ntz"),
    ),
)

CREDIT_PULLS = Table(
    "credit_history",
    (
        Field("credit_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("credit_score", "int", limits=(300, 900)),
        Field("total_accounts", "int", default=0),
        Field("active_accounts", "int", default=0),
        Field("closed_accounts", "int", default=0),
        Field("overdue_30_count", "int", default=0),
        Field("overdue_60_count", "int", default=0),
        Field("overdue_90_count", "int", default=0),
        Field("total_credit_limit", "decimal(12,2)", default=0),
        Field("current_balance", "decimal(12,2)", default=0),
        Field("enquiries_last_6m", "int", default=0),
        Field("enquiries_last_12m", "int", default=0),
        Field("credit_history_length_months", "int", default=0),
        Field("bureau_pull_date", "date"),
        Field("created_at", "timestamp_ntz"),
    ),
    has_copies=True,
)

LOANS = Table(
    "loan_applications",
    (
        Field("loan_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("loan_amount", "decimal(12,2)", required=True, positive=True),
        Field("loan_term_months", "int", required=True, limits=TERM_LIMITS),
        Field("interest_rate", "decimal(5,2)", required=True, limits=(1, 40)),
        Field("emi_amount", "decimal(10,2)"),
        Field("loan_type", "string", choices=LOAN_TYPES),
        Field("loan_purpose", "string", max_length=50),
        Field("is_secured", "boolean", default=False),
        Field("collateral_value", "decimal(12,2)", default=0),
        Field("dti_ratio", "decimal(5,4)"),
        Field("ltv_ratio", "decimal(5,4)"),
        Field("application_date", "date"),
        Field("approval_date", "date"),
        Field("disbursement_date", "date"),
        Field("status", "string", choices=LOAN_STATUSES, default="Pending"),
        Field("is_default", "boolean", default=False),
        Field("risk_grade", "string", choices=RISK_GRADES),
        Field("created_at", "timestamp_ntz"),
    ),
)

REPAYMENTS = Table(
    "repayment_history",
    (
        Field("repayment_id", "bigint"),
        Field("loan_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("installment_number", "int"),
        Field("due_date", "date"),
        Field("payment_date", "date"),
        Field("amount_due", "decimal(10,2)", required=True),
        Field("amount_paid", "decimal(10,2)", default=0),
        Field("days_past_due", "int", default=0),
        Field("is_late", "boolean", default=False),
        Field("is_partial", "boolean", default=False),
        Field("outstanding_balance", "decimal(12,2)", default=0),
        Field("principal_component", "decimal(10,2)", default=0),
        Field("interest_component", "decimal(10,2)", default=0),
        Field("payment_method", "string", choices=PAYMENT_METHODS),
        Field("created_at", "timestamp_ntz"),
    ),
    has_copies=True,
)

CUSTOMER_UPDATES = Table(
    "customer_updates",
    (
        Field("update_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("updated_at", "timestamp_ntz"),
        Field("csv_line", "string"),
    ),
    has_copies=True,
)

FORMS = Table(
    "application_forms",
    (
        Field("form_id", "bigint"),
        Field("submitted_at", "timestamp_ntz"),
        *APPLICATION_FIELDS,
    ),
    has_copies=True,
)

REQUESTS = Table(
    "api_requests",
    (
        Field("request_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("payload", "string"),
    ),
    has_copies=True,
)

SCORES = Table(
    "model_scores",
    (
        Field("score_id", "bigint"),
        Field("loan_id", "bigint"),
        Field("model_version", "string"),
        Field("probability", "double"),
        Field("scored_at", "timestamp_ntz"),
    ),
    has_copies=True,
)

RECORDED_METRICS = ("auc_roc", "auc_pr", "f1_score", "ks_statistic", "gini")

MODEL_VERSIONS = Table(
    "model_versions",
    (
        Field("model_version", "string"),
        Field("model_name", "string"),
        Field("trained_at", "timestamp_ntz"),
        *(Field(metric, "double") for metric in RECORDED_METRICS),
        Field("feature_count", "int"),
        Field("hyperparameters", "string"),
        Field("dataset_size", "struct<train: bigint, test: bigint>"),
        Field("decision_threshold", "double"),
        Field("intercept", "double"),
        Field("notes", "string"),
    ),
)

# The next two tables have multiple rows per model version: one per feature and one per tree node.
MODEL_FEATURES = Table(
    "model_features",
    (
        Field("model_version", "string"),
        Field("feature_index", "int"),
        Field("feature", "string"),
        Field("weight", "double"),
        Field("center", "double"),
        Field("spread", "double"),
        Field("train_mean", "double"),
    ),
)

MODEL_TREES = Table(
    "model_trees",
    (
        Field("model_version", "string"),
        Field("tree_no", "int"),
        Field("node_no", "int"),
        Field("feature_index", "int"),
        Field("split_value", "double"),
        Field("left_node", "int"),
        Field("right_node", "int"),
        Field("leaf_value", "double"),
        Field("cover", "bigint"),
    ),
)

TRAINING_REPORTS = Table(
    "training_reports",
    (
        Field("run_id", "bigint"),
        Field("report", "string"),
        Field("threshold_report", "string"),
        Field("saved_models", "array<string>"),
        Field("train_rows", "bigint"),
        Field("test_rows", "bigint"),
    ),
)

LENDING_TABLES = (CUSTOMERS, CREDIT_PULLS, LOANS, REPAYMENTS)

# The parent tables that each lending table references by foreign key.
PARENT_TABLES = {
    CUSTOMERS: (),
    CREDIT_PULLS: (CUSTOMERS,),
    LOANS: (CUSTOMERS,),
    REPAYMENTS: (CUSTOMERS, LOANS),
}
