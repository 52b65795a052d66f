"""Restartable upserts on plain Parquet."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendframe.frames import create_empty_dataframe
from lendframe.sources import storage

_COMMIT_MARKER = "_commit.json"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Assumes non-null keys and a single writer.

    Each upsert writes only the changed rows to a new numbered directory, so its cost scales with the delta, not the
    table. Reads merge the deltas into the latest snapshot; after ``max_changes`` deltas, the next upsert writes a new
    snapshot. A commit is visible only once its marker exists, so an interrupted upsert is safe to retry.
    This class never deletes data; ``superseded_folders`` lists the directories a retention job can remove.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    schema: StructType | str
    max_changes: int = 16

    def last_commit(self) -> dict[str, Any] | None:
        """Return the ``number`` and metadata of the latest commit, or ``None`` for a new table."""
        commits = self._live_commits()
        return commits[-1] if commits else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given commit number."""
        return self._rows(self._live_commits(before))

    def written_by(self, number: int) -> DataFrame:
        """Read the rows written by one commit: the changed rows for a delta, or all rows for a snapshot."""
        return self.spark.read.schema(self.schema).parquet(self._folder(number))

    def upsert(self, df: DataFrame, number: int | None = None, **notes: Any) -> bool:
        """Insert or replace rows by key as commit ``number``, which defaults to the next number.

        Returns ``False`` without writing if that commit has already been applied.
        """
        commits = self._live_commits()
        last_number = commits[-1]["number"] if commits else -1
        number = last_number + 1 if number is None else number
        if number <= last_number:
            return False
        is_snapshot = not commits or len(commits) > self.max_changes
        if commits and is_snapshot:
            df = self._overlay(self._rows(commits), df)
        df.write.parquet(self._folder(number), mode="overwrite")
        marker = {"number": number, "is_full_copy": is_snapshot, **notes}
        storage.write_marker(
            self.spark, f"{self._folder(number)}/{_COMMIT_MARKER}", marker
        )
        return True

    def superseded_folders(self) -> list[str]:
        """List the commit directories no longer needed to read the current table or replay the last upsert."""
        last_commit = self.last_commit()
        required_commits = last_commit and self._live_commits(
            before=last_commit["number"]
        )
        names = storage.list_names(self.spark, self.path)
        commit_dirs = [
            f"{self.path}/{name}" for name in names if name.startswith("commit=")
        ]
        return [
            path
            for path in commit_dirs
            if required_commits and path < self._folder(required_commits[0]["number"])
        ]

    def _folder(self, number: int) -> str:
        return f"{self.path}/commit={number:010d}"

    def _live_commits(self, before: int | None = None) -> list[dict[str, Any]]:
        """Return the latest snapshot commit and the delta commits after it, oldest first."""
        commits = []
        for name in reversed(storage.list_names(self.spark, self.path)):
            marker_path = f"{self.path}/{name}/{_COMMIT_MARKER}"
            if not storage.exists(self.spark, marker_path):
                continue
            commit = storage.read_json(self.spark, marker_path, "a commit marker")
            if before is None or commit["number"] < before:
                commits.append(commit)
                if commit["is_full_copy"]:
                    break
        return commits[::-1]

    def _rows(self, commits: list[dict[str, Any]]) -> DataFrame:
        if not commits:
            return create_empty_dataframe(self.spark, self.schema)
        snapshot_dir, *delta_dirs = [
            self._folder(commit["number"]) for commit in commits
        ]
        snapshot_df = self.spark.read.schema(self.schema).parquet(snapshot_dir)
        if not delta_dirs:
            return snapshot_df
        updates_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*delta_dirs)
        )
        if len(delta_dirs) > 1:
            latest_record = F.max_by(F.struct(*snapshot_df.columns), "commit").alias(
                "newest"
            )
            updates_df = (
                updates_df.groupBy(*self.key).agg(latest_record).select("newest.*")
            )
        return self._overlay(snapshot_df, updates_df.drop("commit"))

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return base_df.join(updates_df, list(self.key), "left_anti").unionByName(
            updates_df
        )
