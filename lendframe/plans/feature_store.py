"""A persisted per-loan feature table, refreshed incrementally from newly arrived files."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.frames import create_empty_dataframe, publish
from lendframe.operators import changes
from lendframe.session import run_concurrently, new_scratch_dir
from lendframe.sources import storage
from lendframe.sources.keyed_table import KeyedTable
from lendframe.sources.schemas import LOANS, REPAYMENTS, CREDIT_PULLS
from lendframe.sources.tables import FILES_DDL, list_files, read_files, read_tables

INITIAL_LOAD_CUTOFF = datetime(2025, 12, 1)

_SOURCE_TABLES = (LOANS, CREDIT_PULLS, REPAYMENTS)


@dataclass(frozen=True)
class FeatureStore:
    """The per-loan feature table, its two running-total state tables and a batch log, all stored under ``path``.

    New rows in a batch are identified by ID, never by timestamp, and go to a write-ahead log before being applied.
    Rows may therefore arrive out of order or more than once, and an interrupted refresh resumes with the same input.
    """

    spark: SparkSession
    path: str

    @property
    def _loans(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.path}/loans",
            ("loan_id",),
            f"{changes.STORE_DDL}, refresh int",
        )

    def refreshes(self) -> int:
        """Return the number of committed batches, including the initial load."""
        return (self._loans.last_commit() or {"number": -1})["number"] + 1

    def applied_files(self) -> DataFrame:
        """Return the source files that have been fully ingested."""
        return self._logged("files", FILES_DDL, range(self.refreshes()))

    def read(self) -> DataFrame:
        """Return all stored loans, each with its ``change`` type from the latest incremental refresh."""
        change_type = F.expr(
            f"IF(refresh > 0 AND refresh = {self.refreshes() - 1}, change, 'unchanged')"
        )
        return self._loans.read().withColumn("change", change_type).drop("refresh")

    def refresh(
        self,
        loans: DataFrame,
        credit_pulls: DataFrame,
        postings: DataFrame,
        files: DataFrame | None = None,
    ) -> None:
        """Merge new rows into the store and mark ``files`` as applied."""
        self.resume()
        number = self.refreshes()
        batch = {
            LOANS.name: loans.select("loan_id", "customer_id"),
            CREDIT_PULLS.name: credit_pulls.select(
                "customer_id", "bureau_pull_date", "credit_id", "credit_score"
            ),
            REPAYMENTS.name: postings.select(
                "repayment_id", "loan_id", "is_late", "days_past_due"
            ),
            "files": (
                create_empty_dataframe(self.spark, FILES_DDL)
                if files is None
                else files
            ),
        }
        if number:
            # Credit pulls need no deduplication: keeping the latest pull is idempotent.
            applied_postings_df = self._logged(
                REPAYMENTS.name, REPAYMENTS.ddl, range(number)
            )
            batch[REPAYMENTS.name] = changes.filter_new_rows(
                batch[REPAYMENTS.name], applied_postings_df, "repayment_id"
            )
            batch[LOANS.name] = changes.filter_new_rows(
                batch[LOANS.name], self._loans.read(), "loan_id"
            )
        batch_dir = self._delivery(number)
        run_concurrently(
            self.spark,
            *[
                partial(publish, df, f"{batch_dir}/{name}")
                for name, df in batch.items()
            ],
        )
        storage.write_marker(
            self.spark, f"{batch_dir}/_logged.json", {"number": number}
        )
        self.resume()

    def resume(self) -> None:
        """Apply the pending batch, if one has been logged but not committed."""
        number = self.refreshes()
        if storage.exists(self.spark, f"{self._delivery(number)}/_logged.json"):
            self._apply(
                number,
                *[
                    self._logged(table.name, table.ddl, [number])
                    for table in _SOURCE_TABLES
                ],
            )

    def _delivery(self, number: int) -> str:
        return f"{self.path}/deliveries/{number:010d}"

    def _logged(self, name: str, ddl: str, numbers: Sequence[int]) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(
            *[f"{self._delivery(number)}/{name}" for number in numbers]
        )

    def _apply(
        self,
        number: int,
        loans: DataFrame,
        credit_pulls: DataFrame,
        postings: DataFrame,
    ) -> None:
        borrower_totals = KeyedTable(
            self.spark,
            f"{self.path}/borrowers",
            ("customer_id",),
            changes.BORROWER_TOTALS_DDL,
        )
        posting_totals = KeyedTable(
            self.spark,
            f"{self.path}/postings",
            ("loan_id",),
            changes.POSTING_TOTALS_DDL,
        )

        def read_previous_state(table: KeyedTable) -> DataFrame | None:
            return table.read(before=number) if number else None

        run_concurrently(
            self.spark,
            lambda: borrower_totals.upsert(
                changes.update_borrower_totals(
                    read_previous_state(borrower_totals), loans, credit_pulls
                ),
                number,
            ),
            lambda: posting_totals.upsert(
                changes.update_posting_totals(
                    read_previous_state(posting_totals), loans, postings
                ),
                number,
            ),
        )
        updated_totals = borrower_totals.written_by(number), posting_totals.written_by(
            number
        )
        upserts_df = changes.get_store_inserts(loans, *updated_totals)
        if number:
            upserts_df = upserts_df.unionByName(
                changes.get_store_updates(self._loans.read(), *updated_totals)
            )
        self._loans.upsert(upserts_df.withColumn("refresh", F.lit(number)), number)


def refresh_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the feature store with newly arrived loans, credit pulls and repayments.

    A new store starts with an initial load of the rows created before ``cutoff``. After that, only new or changed
    files are read and only new or affected loans are rewritten. A run that finds no such files is a no-op.
    """
    store = FeatureStore(
        spark, f"{output_dir or new_scratch_dir(spark, 'store')}/feature_store"
    )
    store.resume()
    pending_files = (
        list_files(spark, data_dir, *_SOURCE_TABLES)
        .exceptAll(store.applied_files())
        .toArrow()
    )
    files_df = spark.createDataFrame(pending_files, FILES_DDL)

    is_incremental = F.lit(True)
    if not store.refreshes():
        is_incremental = F.expr(f"(created_at >= TIMESTAMP_NTZ '{cutoff}') IS TRUE")
        store.refresh(
            *[
                df.filter(~is_incremental)
                for df in read_tables(spark, data_dir, *_SOURCE_TABLES)
            ]
        )
    if len(pending_files):
        store.refresh(
            *[
                read_files(spark, pending_files, table).filter(is_incremental)
                for table in _SOURCE_TABLES
            ],
            files_df,
        )
    return store.read()
