"""Check that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.cli import JOBS
from tallyhouse.expected_sql import PACKAGE, expected_sql
from tests.comparing import IGNORED_COLUMNS, assert_matches_sql

JOBS_WITH_REFERENCE_SQL = sorted(
    path.stem for path in PACKAGE.glob("*/sql/*.sql") if path.stem in JOBS
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def mismatches(request, spark) -> dict[str, Exception | None]:
    """Map each selected job to its exception, or None if it matches. The jobs are small, so they run concurrently."""
    source = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "mismatches" in item.fixturenames
    }

    def check_job(job: str) -> Exception | None:
        try:
            assert_matches_sql(
                JOBS[job](spark, source),
                expected_sql(job),
                source,
                IGNORED_COLUMNS.get(job, ()),
            )
        except Exception as exc:
            return exc
        return None

    with ThreadPoolExecutor(8) as pool:
        return dict(zip(selected_jobs, pool.map(check_job, selected_jobs)))


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(mismatches, job):
    if mismatches[job]:
        raise mismatches[job]


def test_comparison_detects_one_penny_difference_and_duplicate_row(spark, sample):
    result_df = JOBS["scheme_daily_flow"](spark, sample)
    sql = expected_sql("scheme_daily_flow")
    penny = Decimal("0.01")
    for altered_df in (
        result_df.withColumn("in_amount", col("in_amount") + penny),
        result_df.union(result_df.limit(1)),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(altered_df, sql, sample)
