"""Streaming job for credit bureau pulls."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.bands import CREDIT_SCORE_TIERS
from lendframe.functions.columns import alias_columns
from lendframe.functions.finance import delinquency_severity
from lendframe.operators.borrowers import OVERDUE_COUNT_COLUMNS, get_latest_pulls
from lendframe.session import new_scratch_dir
from lendframe.sources.schemas import CREDIT_PULLS
from lendframe.sources.tables import read_stream
from lendframe.streaming import runner


def stream_latest_bureau(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Upsert each customer's latest credit bureau metrics into ``latest_bureau/``.

    Pulls are ordered by pull date rather than arrival time, so duplicate or older pulls have no effect.
    """
    output_columns = ("credit_id", "bureau_pull_date", "credit_score")
    latest_df = get_latest_pulls(
        read_stream(spark, data_dir, CREDIT_PULLS),
        *output_columns,
        *OVERDUE_COUNT_COLUMNS,
    ).select(
        "customer_id",
        *output_columns,
        *alias_columns(
            credit_score_tier=CREDIT_SCORE_TIERS.label("credit_score"),
            delinquency_severity_score=delinquency_severity(),
        ),
    )
    job_dir = f"{output_dir or new_scratch_dir(spark, 'stream')}/latest_bureau"
    return runner.upsert_stream(latest_df, job_dir, "customer_id", trigger_seconds)
