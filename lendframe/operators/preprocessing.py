"""Imputation, encoding and scaling, fitted on training data and applied as column projections."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendframe.functions import bands
from lendframe.functions.columns import (
    Expression,
    to_column,
    nested_literal,
    alias_columns,
    matching_condition_names,
    format_sql_list,
)
from lendframe.functions.text import MISSING_SUFFIX, UNKNOWN
from lendframe.operators.statistics import (
    NumericSummary,
    Summaries,
    as_number,
    describe,
)

# Ordinal features with their levels in ascending order, followed by the nominal features.
ORDINAL_LEVELS = {
    "education": ("Other", "High School", "Bachelor", "Master", "PhD"),
    "age_group": bands.AGE_GROUPS.labels,
    "credit_score_tier": bands.CREDIT_SCORE_TIERS.labels,
    "utilization_bucket": bands.UTILIZATION_BUCKETS.labels,
    "term_bucket": bands.TERM_BUCKETS.labels,
    "rate_tier": bands.RATE_TIERS.labels,
}
ONE_HOT_COLUMNS = ("gender", "marital_status", "employment_type", "loan_type")

# These amounts have extreme outliers, so they are scaled by median and interquartile range.
ROBUST_SCALED_COLUMNS = (
    "annual_income",
    "income_per_dependent",
    "loan_amount",
    "emi_amount",
    "collateral_value",
)

# Flags, small codes and bounded ratios are not scaled. All other numeric columns are standardised.
UNSCALED_COLUMNS = (
    "city_tier",
    "verification_score",
    "active_account_ratio",
    "has_serious_delinquency",
    "credit_utilization",
    "is_thin_file",
    "is_secured",
    "dti_ratio",
    "loan_type_diversity",
    "late_payment_ratio",
    "partial_payment_ratio",
    "ever_90_plus_dpd",
    "avg_payment_to_due_ratio",
    "auto_debit_ratio",
)


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values, storing each column's fill value and training null count."""

    fills: dict[str, float | str]
    train_nulls: dict[str, int]

    @classmethod
    def fit(cls, summaries: Summaries, flags: Iterable[str] = ()) -> "Imputer":
        """Use the median for numeric columns and the mode (smallest on ties) for strings and binary ``flags``."""
        fill_values = {
            name: (
                summary.median if isinstance(summary, NumericSummary) else summary.mode
            )
            for name, summary in summaries.items()
        }
        fill_values |= {
            name: UNKNOWN
            for name, fill_value in fill_values.items()
            if fill_value is None
        }
        fill_values |= {name: float(summaries[name].mean > 0.5) for name in flags}
        return cls(
            fill_values, {name: summary.nulls for name, summary in summaries.items()}
        )

    @property
    def flagged(self) -> list[str]:
        """Columns that had nulls in training and therefore get a missing-value indicator."""
        return [name for name, null_count in self.train_nulls.items() if null_count]

    def raw(self, name: str) -> str:
        """Return SQL for the column with all missing values normalised to null."""
        return name if isinstance(self.fills[name], str) else as_number(name)

    def filled(self, name: str) -> Column:
        """Return the column with missing values imputed."""
        return F.coalesce(F.expr(self.raw(name)), F.lit(self.fills[name]))

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the fitted columns and list each row's active missing-value indicators in ``missing_flags``."""
        missing_flags = matching_condition_names(
            **{
                name + MISSING_SUFFIX: f"{self.raw(name)} IS NULL"
                for name in self.flagged
            }
        )
        return df.withColumns(
            {name: self.filled(name) for name in self.fills}
            | {"missing_flags": missing_flags}
        )


def ordinal_code_sql(name: str) -> str:
    """Return SQL for the zero-based ordinal code. Unknown values map to -1 and nulls stay null."""
    return (
        f"int(array_position(array{format_sql_list(ORDINAL_LEVELS[name])}, {name}) - 1)"
    )


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encodes columns using their training categories in code-point order. Unseen values encode as all zeros."""

    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls, summaries: Summaries, columns: Iterable[str], filled: bool = False
    ) -> "OneHotEncoder":
        """Fit each column's categories. If ``filled`` is set, use the categories present after imputation."""
        fallbacks = {
            name: [UNKNOWN] if filled and summaries[name].nulls else []
            for name in columns
        }
        return cls(
            {
                name: list(summaries[name].values) or fallback
                for name, fallback in fallbacks.items()
            }
        )

    def position_names(self, name: str) -> list[str]:
        """Return the output feature names of the column's one-hot vector."""
        return [f"{name}_{category}" for category in self.categories[name]]

    def place(self, name: str, value: Expression) -> Column:
        """Return the one-based category index, or 0 for nulls and values unseen in training."""
        return F.coalesce(
            F.array_position(
                nested_literal(self.categories[name], "array<string>"), to_column(value)
            ),
            F.lit(0),
        )

    def block(self, name: str, value: Expression, element_type: str = "int") -> Column:
        """Build the one-hot vector by slicing a constant array of zeros with a single 1 in the middle."""
        zeros = [0] * len(self.categories[name])
        start = (len(zeros) + 2 - self.place(name, value)).cast("int")
        return F.slice(
            nested_literal([*zeros, 1, *zeros], f"array<{element_type}>"),
            start,
            len(zeros),
        )


class ScalingParams(NamedTuple):
    """Parameters for ``(x - center) / spread``. ``center`` is ``None`` if the column had no training values."""

    scaling: str = "none"
    center: float | None = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Scaler:
    """Applies standard or robust scaling using each column's fitted center and spread."""

    scales: dict[str, ScalingParams]

    @classmethod
    def fit(cls, summaries: Summaries, filled: bool = False) -> "Scaler":
        """Fit scaling parameters, using post-imputation statistics if ``filled`` is set. A zero spread becomes 1."""
        scales = {}
        for name, summary in summaries.items():
            if not isinstance(summary, NumericSummary) or name in UNSCALED_COLUMNS:
                continue
            if not summary.count:
                center, spread = (0.0 if filled else None), 0.0
            elif name in ROBUST_SCALED_COLUMNS:
                center = summary.median
                spread = summary.quantile(0.75, filled) - summary.quantile(0.25, filled)
            else:
                center, spread = summary.moments(filled)
            scales[name] = ScalingParams(
                "robust" if name in ROBUST_SCALED_COLUMNS else "standard",
                center,
                spread or 1.0,
            )
        return cls(scales)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its scaled value, preserving nulls."""
        return df.withColumns(
            {
                name: (F.expr(as_number(name)) - F.lit(params.center).cast("double"))
                / params.spread
                for name, params in self.scales.items()
            }
        )

    def to_document(self) -> dict[str, Any]:
        """Return the fitted parameters as a JSON-serialisable dict."""
        return {name: params._asdict() for name, params in self.scales.items()}


class FeatureSlot(NamedTuple):
    """Metadata for one element of the feature vector."""

    feature: str
    encoding: str
    train_nulls: int | None = None
    fill_value: float | None = None
    scaling: str = "none"
    center: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Preprocessor:
    """Assembles feature vectors: imputed numeric and ordinal features, null indicators, then one-hot vectors."""

    features: Sequence[str]
    imputer: Imputer
    encoder: OneHotEncoder
    scaler: Scaler

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_types: Mapping[str, str]
    ) -> "Preprocessor":
        """Fit the imputer, encoder and scaler from shared training statistics. ``feature_types`` maps names to types."""
        summaries = describe(
            train_df,
            numbers=[
                name for name, dtype in feature_types.items() if dtype != "string"
            ],
            categories=[
                name for name, dtype in feature_types.items() if dtype == "string"
            ],
            with_quartiles=ROBUST_SCALED_COLUMNS,
            with_values=ONE_HOT_COLUMNS,
        )
        summaries = {name: summaries[name] for name in feature_types}
        return cls(
            list(feature_types),
            Imputer.fit(
                summaries,
                flags=[
                    name for name, dtype in feature_types.items() if dtype == "boolean"
                ],
            ),
            OneHotEncoder.fit(
                summaries,
                [name for name in ONE_HOT_COLUMNS if name in feature_types],
                filled=True,
            ),
            Scaler.fit(summaries, filled=True),
        )

    def restricted_to(self, features: Collection[str]) -> "Preprocessor":
        """Return a preprocessor for a feature subset. Equivalent to refitting, as columns are fitted independently."""

        def select_features(by_feature: dict) -> dict:
            return {
                name: value for name, value in by_feature.items() if name in features
            }

        return Preprocessor(
            [name for name in self.features if name in features],
            Imputer(
                select_features(self.imputer.fills),
                select_features(self.imputer.train_nulls),
            ),
            OneHotEncoder(select_features(self.encoder.categories)),
            Scaler(select_features(self.scaler.scales)),
        )

    @cached_property
    def positions(self) -> list[FeatureSlot]:
        """Metadata for each element of the feature vector, in order."""
        indicator_slots = [
            FeatureSlot(name + MISSING_SUFFIX, "indicator")
            for name in self.imputer.flagged
        ]
        one_hot_slots = [
            FeatureSlot(slot_name, "one_hot")
            for name in self.encoder.categories
            for slot_name in self.encoder.position_names(name)
        ]
        return [*self._measures(), *indicator_slots, *one_hot_slots]

    def _measures(self) -> list[FeatureSlot]:
        """Return one slot per numeric or ordinal feature. Strings that are neither ordinal nor one-hot are dropped."""
        slots = []
        for name in self.features:
            fill_value = self.imputer.fills[name]
            null_count = self.imputer.train_nulls[name]
            if levels := ORDINAL_LEVELS.get(name):
                slots.append(
                    FeatureSlot(
                        name,
                        "ordinal",
                        null_count,
                        (
                            float(levels.index(fill_value))
                            if fill_value in levels
                            else -1.0
                        ),
                    )
                )
            elif not isinstance(fill_value, str):
                slots.append(
                    FeatureSlot(
                        name,
                        "numeric",
                        null_count,
                        fill_value,
                        *self.scaler.scales.get(name, ScalingParams()),
                    )
                )
        return slots

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``unscaled`` and ``scaled`` arrays and an ``unseen_categories`` count."""
        unscaled_exprs, scaled_exprs = [], []
        for slot in self._measures():
            value_sql = (
                ordinal_code_sql(slot.feature)
                if slot.encoding == "ordinal"
                else as_number(slot.feature)
            )
            unscaled_exprs.append(f"coalesce({value_sql}, {slot.fill_value!r}D)")
            scaled_exprs.append(
                f"({unscaled_exprs[-1]} - {slot.center!r}D) / {slot.spread!r}D"
            )
        indicators_sql = ", ".join(
            f"IF({self.imputer.raw(name)} IS NULL, 1D, 0D)"
            for name in self.imputer.flagged
        )
        categorical_columns = {
            name: self.imputer.filled(name) for name in self.encoder.categories
        }
        one_hot_vectors = [
            self.encoder.block(name, value, "double")
            for name, value in categorical_columns.items()
        ]
        unseen_flags = [
            (self.encoder.place(name, value) == 0).cast("int")
            for name, value in categorical_columns.items()
        ]
        passthrough_columns = [name for name in df.columns if name not in self.features]
        return df.withColumn(
            "flags", F.concat(F.expr(f"array({indicators_sql})"), *one_hot_vectors)
        ).select(
            *passthrough_columns,
            *alias_columns(
                unscaled=f"concat(array({', '.join(unscaled_exprs)}), flags)",
                scaled=f"concat(array({', '.join(scaled_exprs)}), flags)",
                unseen_categories=sum(unseen_flags, F.lit(0)),
            ),
        )

    def to_document(self) -> dict[str, Any]:
        """Return the fitted parameters as a JSON-serialisable dict."""
        return {
            "features": list(self.features),
            "imputer": asdict(self.imputer),
            "encoder": asdict(self.encoder),
            "scaler": self.scaler.to_document(),
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "Preprocessor":
        """Restore a preprocessor from the output of ``to_document``."""
        scaler = Scaler(
            {
                name: ScalingParams(**params)
                for name, params in document["scaler"].items()
            }
        )
        return cls(
            document["features"],
            Imputer(**document["imputer"]),
            OneHotEncoder(**document["encoder"]),
            scaler,
        )
