"""Compare every query that has a SQL equivalent with the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from assaylake.catalog import QUERIES
from assaylake.statements import has_statement, load_statement
from tests.support import Table, assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
# Queries that switch execution strategy when a table is too large to broadcast or a key is skewed.
SIZE_DEPENDENT = [
    "medallion_gated_run",
    "csv_raw_ingest",
    "csv_inferred_schema",
    "csv_malformed_lines",
    "csv_resent_files",
    "csv_overlapping_files",
    "silver_upsert",
    "silver_deletes",
    "suite_statistic_rules",
    "stream_top_three_latest_sales",
    "silver_partition_backfill",
    "silver_version_history",
    "gold_top_three_incremental",
    "arrival_delay_profile",
    "amount_outliers",
    "duplicate_transaction_report",
    "sale_recency_rank",
    "risk_zero_fill_bias",
    "ip_prefix_risk_ranking",
    "fraud_address_rings",
    "fraud_exposure_hops",
    "address_risk_propagation",
    "stream_deduplicate",
]
CASES = [
    *[(name, "data_dir", "spark") for name in QUERIES_WITH_SQL],
    *[(name, "awkward_dir", "spark") for name in QUERIES_WITH_SQL],
    *[(name, "empty_dir", "spark") for name in QUERIES_WITH_SQL],
    *[(name, "awkward_dir", "spark_as_if_huge") for name in SIZE_DEPENDENT],
]


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_case(name, input_dir, spark):
        return Table.of(QUERIES[name](spark, input_dir)), run_sql(
            input_dir, load_statement(name)
        )

    items = (item for item in request.session.items if "outcomes" in item.fixturenames)
    cases = [item.callspec.params["case"] for item in items]
    inputs = {
        case: [request.getfixturevalue(name) for name in case[1:]] for case in cases
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_case, case[0], *inputs[case]) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    assert_same_table(*outcomes[case].result())
