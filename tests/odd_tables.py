"""Generate a small edge-case dataset with nulls, duplicates, skewed keys, orphaned foreign keys and boundary values.

All data, including the corrupted text, is synthetic.
"""

import json
import random
import shutil
from pathlib import Path

from lendframe.sources import schemas
from tests.support import append_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "Unknown",
    "male",
    "Gold ",
    'a "b", c\\',
    "two\r\nlines\n",
    "é" * 50,
    "😀" * 51,
    "ｚ",
]
DATES = [
    "2023-02-27",
    "2023-02-28",
    "2023-03-01",
    "2024-01-31",
    "2024-02-28",
    "2024-02-29",
    "2024-12-30",
    "2024-12-31",
]
DATES += ["2025-02-28", "2025-03-01", "2025-04-30", "2025-12-31"]
TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2025-11-30 23:59:59.999999",
    "2025-12-01 00:00:00",
    "2025-12-31 12:00:00.000001",
]

# Boundary values at and around the thresholds that the jobs check.
LENDING_VALUES = {
    "age": [-1, 0, 17, 18, 25, 26, 35, 36, 50, 51, 60, 61, 80, 81],
    "years_employed": ["0.0", "0.9", "1.0", "12.5", "999.9"],
    "annual_income": [
        "-0.06",
        "0.00",
        "0.06",
        "600000.06",
        "1200000.00",
        "333333.33",
        "9999999999.99",
    ],
    "credit_score": [-1, 299, 300, 549, 550, 649, 650, 700, 749, 750, 900, 999],
    "total_credit_limit": ["-5.00", "0.00", "0.01", "100.10", "200000.00"],
    "current_balance": [
        "-9999999999.99",
        "-10.00",
        "10.00",
        "30.03",
        "60.06",
        "80.08",
        "80.09",
        "250000.00",
    ],
    "credit_history_length_months": [0, 11, 12, 240],
    "loan_amount": ["-1.00", "0.00", "0.01", "100000.01", "250000.00", "9999999999.99"],
    "loan_term_months": [-3, 0, 2, 3, 12, 13, 36, 60, 120, 121, 360, 361],
    "interest_rate": [
        "-1.00",
        "0.00",
        "1.00",
        "10.00",
        "10.01",
        "15.00",
        "20.00",
        "40.00",
        "40.01",
    ],
    "collateral_value": ["-1.00", "0.00", "500000.00"],
    "dti_ratio": ["-0.1000", "0.0000", "0.3500", "1.0000", "9.9999"],
    "ltv_ratio": ["0.0000", "0.2000", "0.5000"],
    "installment_number": [*range(1, 16), 0, 63, 64, 65, 360, 65535, 65536, 65537],
    "days_past_due": [-3, 0, 0, 0, 1, 29, 30, 59, 60, 89, 90, 400],
    "probability": [
        0.0,
        0.05,
        0.2,
        0.29,
        0.2899999999999999,
        0.5,
        0.57,
        0.58,
        0.95,
        1.0,
        -0.1,
        1.1,
        float("nan"),
    ],
    "model_version": ["v11", "v11", "v12", "v12", "v10", "v6", "a/b c"],
}
VALUES_BY_TYPE = {
    "int": [0, 1, 1, 2, 3, 3, -1, 11],
    "boolean": [True, False],
    "date": DATES,
    "timestamp_ntz": TIMESTAMPS,
    "decimal(10,2)": [
        "-0.01",
        "0.00",
        "0.01",
        "94.99",
        "95.00",
        "100.00",
        "8333.35",
        "99999999.99",
    ],
    "decimal(12,2)": ["0.00", "1500.25", "9999999999.99"],
}
NON_NULL_COLUMNS = {
    "application_date",
    "due_date",
    "installment_number",
    "model_version",
    "scored_at",
    "submitted_at",
}

FORM = {
    "age": 35,
    "gender": "Female",
    "education": "Master",
    "marital_status": "Single",
    "dependents": 1,
    "employment_type": "Salaried",
    "employment_years": 4.25,
    "annual_income": 640000.0,
    "credit_score": 670,
    "credit_utilization": 30.0,
    "existing_loans": 1,
    "loan_type": "Auto",
    "loan_amount": 450000.0,
    "loan_term_months": 36,
    "interest_rate": 10.0,
}
PROFILE_LINE = "41,Male,Married,2,PhD,Salaried,7.5,820000.0,2,Tarnavi,True,False"


def _random_skewed_key(rng, max_key):
    """Return key 1 about a third of the time, otherwise a uniform key that occasionally has no parent row."""
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_key + 2)


def _random_value(rng, field):
    if field.name in ("customer_id", "loan_id"):
        return _random_skewed_key(rng, 60 if field.name == "customer_id" else 150)
    if field.name not in NON_NULL_COLUMNS and rng.random() < 0.08:
        return None
    if field.name in LENDING_VALUES:
        return rng.choice(LENDING_VALUES[field.name])
    if field.type == "string":
        return rng.choice(
            field.choices if field.choices and rng.random() < 0.93 else EDGE_CASE_TEXTS
        )
    return rng.choice(VALUES_BY_TYPE[field.type])


def _rows(rng, table, count):
    return [
        {table.key: key}
        | {field.name: _random_value(rng, field) for field in table.fields[1:]}
        for key in range(1, count + 1)
    ]


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)


def _random_application(rng):
    application = {}
    for field in schemas.APPLICATION_FIELDS:
        python_type = {"int": int, "double": float, "string": str}[field.type]
        application[field.name] = python_type(
            rng.choice([*(field.choices or field.limits), *[FORM[field.name]] * 2])
        )
    return application


def _random_form(rng, form_id):
    form = _random_application(rng) | {
        "form_id": form_id,
        "submitted_at": rng.choice(TIMESTAMPS),
    }
    for field in rng.sample(schemas.APPLICATION_FIELDS, rng.choice([0, 0, 0, 1, 3])):
        invalid_values = (
            EDGE_CASE_TEXTS
            if field.choices
            else [field.limits[0] - 1, field.limits[1] + 1]
        )
        non_finite_values = (
            [float("nan"), float("inf"), float("-inf")]
            if field.type == "double"
            else []
        )
        form[field.name] = rng.choice([None, *invalid_values, *non_finite_values])
    return form


def _random_payload(rng):
    body = _random_application(rng)
    for name in rng.sample(sorted(body), rng.choice([0, 1, 1, 2])):
        value = body.pop(name)
        mutated = rng.choice(
            [
                str(value),
                str(value),
                f" {value}",
                [value],
                None,
                True,
                31.5,
                "1e1",
                "Tractor",
                -1,
            ]
        )
        body[rng.choice([name, name, name.upper()])] = mutated
    text = json.dumps(body | {"partner": {"age": 3}}, indent=rng.choice([None, 2]))
    return rng.choice(
        [text] * 30
        + [
            None,
            "",
            "null",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            text.replace('"', "'"),
        ]
    )


def _random_profile_line(rng):
    fields = PROFILE_LINE.split(",")
    edge_cases = [
        "",
        '""',
        "34.0",
        "34.5",
        "-0",
        "2.25",
        "999.95",
        "1",
        "FALSE",
        " 1",
        "+1",
        "9" * 40,
    ]
    edge_cases += ['"a,""b"""', "a\\", "x" * 51]
    for index in rng.sample(range(12), rng.choice([0, 1, 1, 2])):
        fields[index] = rng.choice([*edge_cases, f'"{fields[index]}"'])
    line = ",".join(fields)
    return rng.choice(
        [line] * 20 + [None, "", line + ",", line.rpartition(",")[0], "," * 11]
    )


def _make_training_runs():
    def make_report(**details):
        return json.dumps(
            {"timestamp": "2025-06-04T04:29:12", "model_details": details}
        )

    model_result = {
        "metrics": {"auc_roc": 0.8, "gini": None},
        "top_10_features": [{"feature": "b"}, {"feature": "a"}],
    }
    reports = [
        make_report(
            leafwise_boost=model_result,
            logistic=model_result,
            other={"metrics": {"auc_roc": 1}},
        ),
        make_report(
            leafwise_boost={"top_10_features": None},
            logistic=None,
            depthwise_boost={"metrics": None},
        ),
        make_report(
            leafwise_boost={"top_10_features": [], "best_params": {"depth": [3]}}
        ),
        *(make_report(), "{}", '{"model_details": []}', '{"model_details": null}'),
        *(
            make_report(logistic=model_result)[:-1],
            make_report(logistic=model_result) + "}",
            "[]",
            "null",
            None,
        ),
    ]
    thresholds = [
        '{"optimal_threshold": {"threshold": 0.2}}',
        '{"optimal_threshold": {"threshold": 0.3}',
        "{}",
        None,
    ]
    saved_models = [
        ["logistic", "leafwise_boost", "logistic", None, "Logistic"],
        ["early_stop_boost", "leafwise_boost"],
    ]
    saved_models += [[], None]
    return [
        {
            "run_id": 100 - run,
            "report": reports[run % 12],
            "threshold_report": thresholds[run // 12 % 4],
        }
        | {
            "saved_models": saved_models[run % 7 % 4],
            "train_rows": None if run % 2 else 80,
        }
        for run in range(48)
    ]


def write_edge_case_tables(data_dir, models_dir, seed=1):
    """Write the edge-case tables, copy the three model registry tables from ``models_dir``, and return ``data_dir``."""
    rng = random.Random(seed)
    loans = _rows(rng, schemas.LOANS, 150)
    postings = _rows(rng, schemas.REPAYMENTS, 1500)
    for posting in postings:
        if posting["loan_id"] <= len(loans) and rng.random() < 0.9:
            posting["customer_id"] = loans[posting["loan_id"] - 1]["customer_id"]
    updates = [
        {
            "update_id": key,
            "customer_id": _random_skewed_key(rng, 70),
            "updated_at": rng.choice(TIMESTAMPS),
        }
        | {"csv_line": _random_profile_line(rng)}
        for key in range(400)
    ]
    requests = [
        {
            "request_id": key,
            "received_at": rng.choice(TIMESTAMPS),
            "payload": _random_payload(rng),
        }
        for key in range(200)
    ]

    append_rows(data_dir, schemas.CUSTOMERS, _rows(rng, schemas.CUSTOMERS, 60))
    append_rows(data_dir, schemas.LOANS, loans)
    append_rows(data_dir, schemas.TRAINING_REPORTS, _make_training_runs())
    for table, rows in {
        schemas.CREDIT_PULLS: _rows(rng, schemas.CREDIT_PULLS, 200),
        schemas.REPAYMENTS: postings,
        schemas.CUSTOMER_UPDATES: updates,
        schemas.FORMS: [_random_form(rng, key) for key in range(120)],
        schemas.REQUESTS: requests,
        schemas.SCORES: _rows(rng, schemas.SCORES, 900),
    }.items():
        append_rows(data_dir, table, _add_duplicates(rng, rows))
    return copy_tables(
        models_dir,
        data_dir,
        schemas.MODEL_VERSIONS,
        schemas.MODEL_FEATURES,
        schemas.MODEL_TREES,
    )


def copy_tables(source_dir, target_dir, *tables):
    """Copy single-file Parquet tables into ``target_dir`` and return its path."""
    Path(target_dir).mkdir(parents=True, exist_ok=True)
    for table in tables:
        shutil.copyfile(
            Path(source_dir) / f"{table.name}.parquet",
            Path(target_dir) / f"{table.name}.parquet",
        )
    return str(target_dir)
