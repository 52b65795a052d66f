"""Test the corpus jobs against their reference SQL and through the CLI."""

import pyarrow.parquet as pq
import pytest

from lendframe import cli
from lendframe.llm import jobs, jobs_sql
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.repeated_word_spans: jobs_sql.REPEATED_WORD_SPANS,
    jobs.repeated_byte_spans: jobs_sql.REPEATED_BYTE_SPANS,
    jobs.web_archive_round_trip: jobs_sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXPECTED_SQL_BY_JOB[job], data_dir)


def test_job_runs_from_cli(spark, data_dir, sample_documents, tmp_path):
    argv = [
        "document_token_counts",
        data_dir,
        "--token-limit",
        "40",
        "--result-dir",
        f"{tmp_path}/counts",
    ]
    assert cli.main(argv, modules=[jobs]) == 0
    counts = pq.read_table(f"{tmp_path}/counts").to_pylist()
    assert len(counts) == len(sample_documents)
    assert all(row["over_limit"] == (row["n_tokens"] > 40) for row in counts)
