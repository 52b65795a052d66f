"""Feature name formatting and strict JSON parsing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendframe.functions.columns import Expression, to_column

MISSING_SUFFIX = "_is_missing"
UNKNOWN = "Unknown"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def fill_null_category(category: Expression) -> Column:
    """Cast the category to a string and replace nulls with ``UNKNOWN``."""
    return F.coalesce(to_column(category).cast("string"), F.lit(UNKNOWN))


def to_title_case(name: Expression) -> Column:
    """Replace underscores with spaces and capitalize each letter that is not preceded by another letter."""
    words = F.split(F.translate(to_column(name), "_", " "), r"(?<!\p{L})(?=\p{L})")
    return F.array_join(F.transform(words, lambda word: F.initcap(word)), "")


def display_name(feature: Expression, one_hot_columns: Sequence[str]) -> Column:
    """Format a feature name for display, e.g. 'Credit Score (Missing)', 'Loan Type: Gold' or 'Dti Ratio'."""
    feature = to_column(feature)
    one_hot_pattern = rf"(?s)\A({'|'.join(one_hot_columns)})_(.*)"
    base_name = F.regexp_replace(feature, rf"{MISSING_SUFFIX}\z", "")
    column = F.regexp_extract(feature, one_hot_pattern, 1)
    category = F.regexp_extract(feature, one_hot_pattern, 2)
    return (
        F.when(
            feature.endswith(MISSING_SUFFIX),
            F.concat(to_title_case(base_name), F.lit(" (Missing)")),
        )
        .when(
            feature.rlike(one_hot_pattern),
            F.concat(to_title_case(column), F.lit(": "), category),
        )
        .otherwise(to_title_case(feature))
    )


def parse_json_object(text: Expression, fields_ddl: str) -> Column:
    """Parse the given fields from a JSON string, returning null unless it is exactly one complete object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    whose second element is a sentinel containing the text's hash. The input is valid only if that sentinel is parsed.
    """
    text = to_column(text)
    checksum = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), checksum, F.lit("}]")
    )
    parsed = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _seal string>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & (F.get(elements, 1)["_seal"] == checksum)
        return F.when(is_valid, F.get(elements, 0))

    # Bind the parsed value to a lambda variable so Spark does not re-parse the text for each reference.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]
