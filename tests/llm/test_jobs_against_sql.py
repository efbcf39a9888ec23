"""Test the corpus jobs against their reference SQL queries in DuckDB."""

import duckdb
import pytest

from plantseries.llm import jobs, jobs_sql
from tests.support import collect_sorted_tuples

SQL_BY_JOB = {
    jobs.deduplicate_embeddings: jobs_sql.VECTOR_DUPLICATE_GROUPS,
    jobs.deduplicate_lines: jobs_sql.TEXTS_WITHOUT_REPEATED_RUNS,
    jobs.deduplicate_documents: jobs_sql.DOCUMENT_DUPLICATE_GROUPS,
    jobs.score_fluency: jobs_sql.FLUENCY_SCORES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, larger_sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{larger_sample_dir}/{name}.parquet'"
            )
        sql_result = connection.sql(SQL_BY_JOB[job])
        columns = sql_result.columns
        expected = sorted(sql_result.fetchall())
    result_df = job(spark, larger_sample_dir)
    assert result_df.columns == columns
    assert collect_sorted_tuples(result_df) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]
