"""Ingestion jobs: validated loads, customer updates from branches and surrogate key assignment."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from lendframe.frames import cached, publish, create_small_dataframe, spread
from lendframe.functions.columns import alias_columns
from lendframe.operators import changes, integrity, loan_book, rules
from lendframe.session import run_concurrently, new_scratch_dir, session_settings
from lendframe.sources.csv_files import read_csv, write_csv
from lendframe.sources.keyed_table import KeyedTable
from lendframe.sources.profile_lines import parse_profile_lines
from lendframe.sources.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    LENDING_TABLES,
    PARENT_TABLES,
    REPAYMENTS,
    Table,
)
from lendframe.sources.tables import read_table, table_path

# Spark's V2 Parquet reader serves unfiltered counts from footer metadata. Other formats keep their default reader.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def export_lending_tables(spark: SparkSession, data_dir: str, csv_dir: str) -> None:
    """Write each of the four lending tables as a directory of CSV files."""
    tables = {
        table.name: spread(read_table(spark, data_dir, table))
        for table in LENDING_TABLES
    }
    run_concurrently(
        spark,
        *[partial(write_csv, df, f"{csv_dir}/{name}") for name, df in tables.items()],
    )


def load_csv_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_line_records: bool = False,
) -> DataFrame:
    """Load the four lending tables from CSV directories and return a row count reconciliation.

    Rows are deduplicated and default values applied. Rows that are malformed, violate a rule, or reference a customer
    or loan that was not loaded go to ``quarantine/`` with their rejection reasons. Valid rows overwrite the tables in
    ``tables/``, which other jobs can use as their data directory. If no value contains a line break, set
    ``single_line_records`` so that large files can be split across tasks.
    """
    output_dir = output_dir or new_scratch_dir(spark, "load")
    loaded: dict[Table, DataFrame] = {}
    counts, multi_line = {}, not single_line_records
    while pending := [table for table in LENDING_TABLES if table not in loaded]:
        ready = [
            table
            for table in pending
            if all(parent in loaded for parent in PARENT_TABLES[table])
        ]
        load_tasks = [
            partial(_load_table, spark, data_dir, output_dir, table, loaded, multi_line)
            for table in ready
        ]
        for table, result in zip(
            ready, run_concurrently(spark, *load_tasks), strict=True
        ):
            loaded[table], counts[table] = result
    return _reconcile_row_counts(spark, output_dir, loaded, counts)


def _load_table(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    table: Table,
    loaded: Mapping[Table, DataFrame],
    multi_line: bool,
) -> tuple[DataFrame, dict[str, int]]:
    """Load one table and return it with the input, duplicate and rejected row counts observed during the writes."""
    path = f"{csv_dir}/{table.name}"
    description = f"the CSV files of {table.name}"
    raw_df = read_csv(
        spark, path, table.ddl, description, multi_line=multi_line, keep_unreadable=True
    )
    parents = {parent: loaded[parent] for parent in PARENT_TABLES[table]}
    input_metrics = alias_columns(
        rows_read="coalesce(sum(copies), 0)",
        repeated_rows="coalesce(sum(copies - 1), 0)",
    )
    quarantine_metrics = alias_columns(
        invalid_rows="count(violations)", orphan_rows="count_if(violations IS NULL)"
    )
    input_observation = Observation()
    quarantine_observation = Observation()
    with cached(integrity.deduplicate_with_counts(raw_df)) as deduplicated_df:
        validated_df = integrity.validate_for_load(deduplicated_df, table, parents)
        loadable_df = integrity.get_loadable_rows(
            validated_df.observe(input_observation, *input_metrics), table
        )
        quarantined_df = rules.filter_quarantined(validated_df).observe(
            quarantine_observation, *quarantine_metrics
        )
        # Write sequentially: with no foreign key check to warm the cache, concurrent writes would both populate it.
        written_df = publish(loadable_df, table_path(f"{output_dir}/tables", table))
        publish(quarantined_df, table_path(f"{output_dir}/quarantine", table))
    return written_df, input_observation.get | quarantine_observation.get


def _reconcile_row_counts(
    spark: SparkSession,
    output_dir: str,
    loaded: Mapping[Table, DataFrame],
    counts: Mapping[Table, dict[str, int]],
) -> DataFrame:
    """Return one row per table with input row counts by outcome. Loaded counts come from the written files."""

    def summarize_load(table: Table) -> DataFrame:
        # A DataFrame keeps the reader it was created with, so re-read the files to use the V2 reader.
        written_df = spark.read.schema(loaded[table].schema).parquet(
            table_path(f"{output_dir}/tables", table)
        )
        total_sql = (
            f"sum({integrity.GENERATED_COLUMNS[table][0]})"
            if table in integrity.GENERATED_COLUMNS
            else "NULL"
        )
        return written_df.selectExpr(
            f"'{table.name}' AS table_name",
            *[f"{count}L AS {name}" for name, count in counts[table].items()],
            "count(*) AS rows_loaded",
            f"CAST({total_sql} AS decimal(28,4)) AS derived_total",
        )

    with session_settings(spark, _AGGREGATE_PUSHDOWN_CONF):
        summary_df = reduce(DataFrame.union, map(summarize_load, loaded))
        # An empty file's footer yields no count, so the pushed-down count of an empty table is null.
        rows = [
            row.asDict() | {"rows_loaded": row.rows_loaded or 0}
            for row in summary_df.collect()
        ]
    return create_small_dataframe(spark, rows, summary_df.schema.toDDL())


def load_lending_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the lending tables to ``csv/`` and reload them as typed, validated tables."""
    output_dir = output_dir or new_scratch_dir(spark, "load")
    export_lending_tables(spark, data_dir, f"{output_dir}/csv")
    return load_csv_tables(spark, f"{output_dir}/csv", output_dir)


def parse_customer_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the raw customer profile lines sent by branches.

    Writes ``customer_updates/``. Lines whose status is not 'ok' go to a separate partition, with their raw text and
    rejection reasons.
    """
    output_dir = output_dir or new_scratch_dir(spark, "updates")
    parsed_df = parse_profile_lines(read_table(spark, data_dir, CUSTOMER_UPDATES))
    validated_df = parsed_df.withColumn(
        "verdict", rules.verdict_column("status = 'ok'")
    )
    return publish(validated_df, f"{output_dir}/customer_updates", "verdict").drop(
        "csv_line", "bad_fields", "verdict"
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid branch updates into the ``customers/`` table, keeping the latest record for each customer.

    A new table is seeded with the customers in ``data_dir``. The ``change`` column records how each row differs from
    that initial snapshot. Stale, out-of-order and duplicate updates have no effect, so the job is idempotent.
    """
    output_dir = output_dir or new_scratch_dir(spark, "customers")
    initial_df = read_table(spark, data_dir, CUSTOMERS).select(
        "*", *alias_columns(update_id="bigint(NULL)", change="'unchanged'")
    )
    table = KeyedTable(
        spark, f"{output_dir}/customers", ("customer_id",), initial_df.schema
    )
    updates, _ = run_concurrently(
        spark,
        lambda: parse_customer_updates(spark, data_dir, output_dir),
        lambda: table.upsert(initial_df, number=0),
    )
    table.upsert(
        changes.get_customer_upserts(table.read(), updates.filter("status = 'ok'"))
    )
    return table.read().drop("created_at", "update_id")


def assign_repayment_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys from 1, ordered by loan and installment, and write ``keyed_postings/``."""
    output_dir = output_dir or new_scratch_dir(spark, "keys")
    keyed_df = publish(
        loan_book.assign_posting_keys(read_table(spark, data_dir, REPAYMENTS)),
        f"{output_dir}/keyed_postings",
    )
    return keyed_df.select(
        "repayment_id", "posting_key", "loan_id", "installment_number"
    )
