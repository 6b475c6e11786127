"""Scaling tests that use Spark event log metrics to check data skew, early filtering and incremental merges."""

import json
from datetime import date, datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyhouse.cli import JOBS
from tallyhouse.operators import clustering
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tests.feeds import write_feed, write_feeds

# Lower Spark's size thresholds so the sample behaves like a much larger dataset.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def spark(settings, tmp_path_factory):
    event_log_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with SparkSession.Builder().config(
        map={**settings, **event_log_conf}
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


def collect_task_metrics(
    spark: SparkSession, job: str, *job_args: object, read_result: bool = True
) -> list[dict]:
    """Run the job and return per-task metrics. Relies on Spark flushing the event log after each Spark job."""
    (log_file,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    drain_listener_bus()
    with log_file.open() as log:
        log.seek(0, 2)
        result_df = JOBS[job](spark, *job_args)
        if read_result:
            result_df.write.format("noop").mode("overwrite").save()
        drain_listener_bus()
        events = [
            json.loads(line)
            for line in log
            if '"Task Metrics"' in line or "SparkListenerJobStart" in line
        ]
    micro_batch_events = [
        event
        for event in events
        if "streaming.sql.batchId" in event.get("Properties", ())
    ]
    streaming_stage_ids = {
        stage_id for event in micro_batch_events for stage_id in event["Stage IDs"]
    }
    assert bool(streaming_stage_ids) == job.endswith("_stream")
    task_events = [event for event in events if "Task Metrics" in event]
    return [
        {
            **event["Task Metrics"],
            "is_streaming": event["Stage ID"] in streaming_stage_ids,
        }
        for event in task_events
    ]


def shuffle_records_per_task(tasks: list[dict]) -> list[int]:
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]


def total_rows_read(tasks: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def total_rows_written(tasks: list[dict]) -> int:
    return sum(task["Output Metrics"]["Records Written"] for task in tasks)


@pytest.fixture(scope="module", params=["busy_account", "repeated_row"])
def lopsided(request, sample, tmp_path_factory) -> str:
    """Skewed sample with twice the transactions: the extra rows all share one account or duplicate one row."""
    source_dir = tmp_path_factory.mktemp(request.param)
    transactions = pq.read_table(f"{sample}/bank_transactions.parquet")
    accounts = pq.read_table(f"{sample}/bank_accounts.parquet")
    current_ids = accounts.filter(
        pc.field("extract_date") == pc.max(accounts["extract_date"])
    )["account_id"]
    completed_txns = transactions.filter(
        pc.field("account_id").isin(current_ids) & (pc.field("status") == "completed")
    )
    hot_key_txns = completed_txns.take([0] * len(transactions))
    if request.param == "busy_account":
        rekeyed_txns = transactions.set_column(
            0, "txn_id", pc.negate(transactions["txn_id"])
        )
        hot_key_txns = rekeyed_txns.set_column(
            1, "account_id", hot_key_txns["account_id"]
        ).cast(transactions.schema)

    skewed_txns = pa.concat_tables([transactions, hot_key_txns])
    (source_dir / "bank_transactions.parquet").mkdir()
    for part in range(16):
        part_txns = skewed_txns.take(list(range(part, len(skewed_txns), 16)))
        pq.write_table(
            part_txns, source_dir / "bank_transactions.parquet" / f"{part}.parquet"
        )
    for feed in set(FEED_SCHEMAS) - {"bank_transactions"}:
        (source_dir / f"{feed}.parquet").symlink_to(f"{sample}/{feed}.parquet")
    return str(source_dir)


@pytest.mark.parametrize(
    "job",
    [
        "fact_transactions",
        "fact_transaction_rejects",
        "fact_asof_account",
        "fact_transactions_versioned",
        "rpt_interest_margin",
        "txn_balance_after",
        "account_statements",
        "rpt_customer_exposure",
        "rpt_customer_360",
        "aml_monitoring_run",
        "aml_nightly_monitoring",
        "approx_active_customers",
        "dq_duplicate_keys",
    ],
)
def test_skewed_transactions_do_not_overload_one_task(spark, configure, lopsided, job):
    configure(LARGE_DATA_CONF)
    max_shuffle_records = max(
        shuffle_records_per_task(collect_task_metrics(spark, job, lopsided))
    )
    assert (
        0
        < max_shuffle_records
        < len(pq.read_table(f"{lopsided}/bank_transactions.parquet")) / 5
    )


@pytest.mark.parametrize(
    ("job", "feed", "shared"),
    [
        ("fact_gl_entries", "gl_entries", {"journal_id": "J1", "debit_amount": 1}),
        ("gl_imbalances", "gl_entries", {"journal_id": "J1", "debit_amount": 1}),
        ("rpt_customer_360", "bank_accounts", {"customer_id": 1}),
        (
            "customer_risk_assessment",
            "risk_records",
            {"record_type": "screening", "customer_id": 1},
        ),
        ("sanctions_name_screening", "bank_customers", {"full_name": "Test Customer"}),
        ("mandate_schedule", "mandate_collections", {"mandate_id": 1}),
    ],
)
def test_hot_key_does_not_overload_one_task(
    spark, configure, tmp_path, job, feed, shared
):
    base_rows_by_feed = {
        "reference_data": [
            {"ref_type": "product"},
            {"ref_type": "gl_account", "code": "4000"},
            {"ref_type": "watchlist", "name": "Test Customer"},
        ],
        "bank_customers": [{}],
        "payment_mandates": [{}],
        "catalog_entries": [{"entry_type": "owner", "targets": ["*"]}],
    }
    for name in FEED_SCHEMAS:
        write_feed(
            tmp_path / f"{name}.parquet" / "others.parquet",
            name,
            base_rows_by_feed.get(name, []),
        )
    id_column = FEED_SCHEMAS[feed].split()[0]
    hot_row_count = 32_000
    for part in range(16):
        rows = [
            {id_column: row_id, **shared}
            for row_id in range(10 + part, 10 + hot_row_count, 16)
        ]
        write_feed(tmp_path / f"{feed}.parquet" / f"{part}.parquet", feed, rows)
    configure(LARGE_DATA_CONF)
    assert (
        0
        < max(shuffle_records_per_task(collect_task_metrics(spark, job, str(tmp_path))))
        < hot_row_count / 4
    )


@pytest.mark.parametrize(
    ("job", "feed", "share"),
    [
        ("high_risk_exposure", "bank_transactions", 0.05),
        ("rpt_arrears_ageing", "bank_transactions", 0.1),
        ("gl_reversals", "gl_entries", 0.05),
        ("rpt_daily_pnl", "gl_entries", 0.25),
        ("pnl_late_restatement", "gl_entries", 0.25),
    ],
)
def test_irrelevant_rows_are_filtered_before_shuffle(spark, sample, job, feed, share):
    shuffle_writes = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in collect_task_metrics(spark, job, sample)
    ]
    assert (
        max(shuffle_writes)
        < share * pq.read_metadata(f"{sample}/{feed}.parquet").num_rows
    )


@pytest.mark.parametrize(
    ("job", "feed", "key"),
    [
        ("aml_alert_upsert", "aml_alerts", "alert_id"),
        ("gl_post_transactions", "bank_transactions", "account_id"),
        ("running_balance_stream", "bank_transactions", "account_id"),
        ("keyed_balance_stream", "bank_transactions", "account_id"),
        ("interaction_session_stream", "crm_records", "customer_id"),
    ],
)
def test_small_merge_does_not_rewrite_or_shuffle_existing_rows(
    spark, tmp_path, warehouse, job, feed, key
):
    existing_count = 5_000
    landing_dir = tmp_path / f"{feed}.parquet"
    id_column = FEED_SCHEMAS[feed].split()[0]
    time_overrides = {
        "aml_alerts": {"updated_at": datetime(2024, 12, 9)},
        "bank_transactions": {"txn_date": date(2024, 12, 9)},
        "crm_records": {"record_ts": datetime(2020, 1, 1)},
    }[feed]
    job_args = {
        "running_balance_stream": [str(landing_dir), str(tmp_path)],
        "keyed_balance_stream": [str(landing_dir), str(tmp_path)],
        "interaction_session_stream": [str(landing_dir)],
    }.get(job, [str(tmp_path)])
    write_feed(
        tmp_path / "bank_accounts.parquet", "bank_accounts", [{}] * existing_count
    )
    write_feed(
        landing_dir / "1.parquet", feed, [{key: i} for i in range(existing_count)]
    )
    initial_rows = set(JOBS[job](spark, *job_args, warehouse).collect())

    ingested_at = datetime(2025, 1, 1) + timedelta(days=1)
    new_rows = [
        {id_column: -1 - i, key: i, "ingested_at": ingested_at, **time_overrides}
        for i in range(3)
    ]
    write_feed(landing_dir / "2.parquet", feed, new_rows)
    tasks = collect_task_metrics(spark, job, *job_args, warehouse, read_result=False)
    assert (
        sum(shuffle_records_per_task(tasks)) < 100
        and 3 <= total_rows_written(tasks) < 20
    )
    # A job may scan the account extract at startup, but its micro-batch reads at most a few Parquet pages.
    assert (
        total_rows_read([task for task in tasks if task["is_streaming"]])
        < existing_count / 4
    )
    assert len(
        set(JOBS[job](spark, *job_args, warehouse).collect()) - initial_rows
    ) in (3, 6)


def test_triangle_match_avoids_join_explosion_on_hub_node(spark, configure, source_of):
    """A two-hop join through the hub would produce 100 million rows."""
    spokes = range(10_000)
    edges = [
        *((f"in{n}", "hub") for n in spokes),
        *(("hub", f"out{n}") for n in spokes),
        ("in7", "out9"),
    ]
    source = source_of(
        ontology_triples=[
            {"subj": subj, "pred": "to", "obj": obj} for subj, obj in edges
        ]
    )
    configure(LARGE_DATA_CONF)
    for patterns in (
        ["?a to ?b", "?b to ?c", "?a to ?c"],
        ["?b to ?c", "?a to ?b", "?a to ?c"],
    ):
        assert sum(
            shuffle_records_per_task(
                collect_task_metrics(spark, "ontology_match", source, patterns)
            )
        ) < 30 * len(edges)
        assert JOBS["ontology_match"](spark, source, patterns).select(
            *"abc"
        ).collect() == [("in7", "hub", "out9")]


@pytest.mark.parametrize(
    ("job", "table", "request_job", "key"),
    [
        ("account_statements", "statement_lines", "fetch_statement", "account_id"),
        ("fact_transactions", "fact_transactions", "fetch_transactions", "account_id"),
        (
            "fact_transactions",
            "fact_transactions",
            "fetch_customer_transactions",
            "customer_id",
        ),
        ("fact_daily_balances", "fact_daily_balances", "fetch_balances", "account_id"),
        ("fact_gl_entries", "fact_gl_entries", "fetch_journal", "journal_id"),
    ],
)
def test_point_lookup_scans_few_rows_and_file_count_is_bounded(
    spark, configure, large_sample, warehouse, job, table, request_job, key
):
    configure(LARGE_DATA_CONF)
    if key == "customer_id":
        JOBS["dim_account"](spark, large_sample, warehouse)
    JOBS[job](spark, large_sample, warehouse)
    stored_rows = pq.read_table(f"{warehouse}/{table}")
    files = list(Path(warehouse, table).rglob("part-*"))
    assert 16 <= len(files) < 16 + len({file.parent for file in files})

    key_value = stored_rows[key][len(stored_rows) // 2].as_py()
    assert JOBS[request_job](spark, warehouse, key_value).count() == len(
        stored_rows.filter(pc.field(key) == key_value)
    )
    assert (
        total_rows_read(collect_task_metrics(spark, request_job, warehouse, key_value))
        < len(stored_rows) / 25
    )


def test_incremental_load_cost_is_independent_of_monthly_volume(spark, tmp_path):
    def measure_cost(existing_count: int) -> tuple[int, int]:
        first_ts = datetime(2024, 12, 20, 2)
        second_ts = datetime(2024, 12, 21, 2)
        run_dir = tmp_path / str(existing_count)
        extract_row = {"extract_date": date(2024, 11, 30), "ingested_at": first_ts}
        ingestion_times = list(enumerate([first_ts] * existing_count + [second_ts] * 5))
        source = write_feeds(
            run_dir / "source",
            reference_data=[{}],
            bank_customers=[extract_row],
            bank_accounts=[extract_row] * 20,
            bank_transactions=[
                {"account_id": i % 20 + 1, "ingested_at": ts}
                for i, ts in ingestion_times
            ],
            gl_entries=[
                {"journal_id": f"J{i}", "ingested_at": ts} for i, ts in ingestion_times
            ],
        )
        JOBS["load_batch"](spark, source, str(run_dir / "warehouse"), first_ts.date())
        tasks = collect_task_metrics(
            spark, "load_batch", source, str(run_dir / "warehouse"), second_ts.date()
        )
        return total_rows_written(tasks), sum(shuffle_records_per_task(tasks))

    (written_large, shuffled_large), (written_small, shuffled_small) = measure_cost(
        20_000
    ), measure_cost(200)
    assert written_large == written_small and shuffled_large == pytest.approx(
        shuffled_small, rel=0.02
    )


def test_nightly_monitoring_cost_is_independent_of_history_size(
    spark, configure, tmp_path
):
    def measure_cost(existing_count: int) -> tuple[int, int]:
        first_ts = datetime(2024, 12, 20, 2)
        second_ts = datetime(2024, 12, 21, 2)
        run_dir = tmp_path / str(existing_count)
        ingestion_times = enumerate([first_ts] * existing_count + [second_ts] * 5)
        source = write_feeds(
            run_dir / "source",
            bank_accounts=[{"ingested_at": first_ts}] * 20,
            bank_transactions=[
                {"account_id": i % 20 + 1, "ingested_at": ts}
                for i, ts in ingestion_times
            ],
        )
        JOBS["monitor_batch"](
            spark, source, str(run_dir / "warehouse"), first_ts.date()
        )
        tasks = collect_task_metrics(
            spark, "monitor_batch", source, str(run_dir / "warehouse"), second_ts.date()
        )
        return total_rows_written(tasks), sum(shuffle_records_per_task(tasks))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    (written_large, shuffled_large), (written_small, shuffled_small) = measure_cost(
        20_000
    ), measure_cost(200)
    assert written_large == written_small and shuffled_large == pytest.approx(
        shuffled_small, rel=0.2
    )


def total_driver_result_bytes(tasks: list[dict]) -> int:
    """Sum the bytes returned to the driver, excluding metrics overhead. Includes data collected for broadcasts."""
    return sum(max(0, task["Result Size"] - 30_000) for task in tasks)


@pytest.fixture(scope="module")
def wide_lineage(tmp_path_factory) -> str:
    """Lineage graph where one calendar feeds 5,000 tables, each feeding a report. Hashed names resist compression."""
    names = [sha256(str(i).encode()).hexdigest() for i in range(5_000)]
    edges = [("core_banking.days", f"warehouse_core.{name}") for name in names]
    edges += [
        (f"warehouse_core.{name}", f"warehouse_reporting.{name}") for name in names
    ]
    flow = {
        "entry_type": "flow",
        "edges": [{"upstream": src, "downstream": dst} for src, dst in edges],
    }
    dataset_template = {
        "entry_type": "dataset",
        "dataset_columns": [{"name": "sort_code"}],
    }
    datasets = [
        {**dataset_template, "name": f"warehouse_core.{name}"} for name in names
    ]
    return write_feeds(
        tmp_path_factory.mktemp("lineage"), catalog_entries=[flow, *datasets]
    )


def test_scenario_suite_does_not_collect_catalog_to_driver(
    spark, wide_lineage, warehouse
):
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    scenarios = ["core_banking_change"]
    assert (
        total_driver_result_bytes(
            collect_task_metrics(
                spark, "scenario_suite_run", wide_lineage, warehouse, scenarios
            )
        )
        < 100_000
    )
    (result,) = spark.read.parquet(f"{warehouse}/scenario_results").collect()
    assert (result.measured, result.status) == (5_000, "PASS")
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def max_rows_written(tasks: list[dict]) -> int:
    return max(task["Output Metrics"]["Records Written"] for task in tasks)


def test_daily_balance_partitions_are_sized_by_days_not_intervals(
    spark, monkeypatch, source_of
):
    monkeypatch.setattr(clustering, "ROWS_PER_TASK", 1_000)
    source = source_of(bank_accounts=[{"opened_date": date(2020, 1, 1)}] * 200)
    tasks = collect_task_metrics(spark, "fact_daily_balances", source)
    assert total_rows_written(tasks) == 200 * 184 and max_rows_written(tasks) < 3_000


def count_column_shuffles(
    spark: SparkSession, source_of, column: str, job: str, *job_args: object
) -> float:
    """Estimate how many times a job shuffles a long string column, using 4,000 transactions plus ten duplicates."""
    base_row = {"ingested_at": datetime(2024, 12, 1, 2)}
    payloads = [
        "".join(sha256(f"{i} {part}".encode()).hexdigest() for part in range(16))
        for i in range(4_000)
    ]
    rows = [
        {"txn_id": i, "account_id": 1, column: payload, **base_row}
        for i, payload in enumerate(payloads)
    ]
    master_data = {
        "reference_data": [{}],
        "bank_customers": [base_row],
        "bank_accounts": [base_row],
    }
    tasks = collect_task_metrics(
        spark,
        job,
        source_of(bank_transactions=rows + rows[:10], **master_data),
        *job_args,
    )
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    ) / sum(map(len, payloads))


def test_load_shuffles_new_transactions_only_for_key_lookup_and_sort(
    spark, configure, source_of, warehouse
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        1
        < count_column_shuffles(
            spark, source_of, "counterparty_name", "load_batch", warehouse
        )
        < 2.5
    )


def test_gl_posting_partitions_are_sized_by_line_count(spark, monkeypatch, source_of):
    monkeypatch.setattr(clustering, "ROWS_PER_TASK", 250)
    tasks = collect_task_metrics(
        spark, "gl_post_transactions", source_of(bank_transactions=[{}] * 5_000)
    )
    assert total_rows_written(tasks) == 2 * 5_000 + 1 and max_rows_written(tasks) < 500


def test_column_lineage_does_not_collect_catalog_to_driver(spark, wide_lineage):
    assert (
        total_driver_result_bytes(
            collect_task_metrics(spark, "column_report_impact", wide_lineage)
        )
        < 100_000
    )


def test_staging_shuffles_only_candidate_duplicates(spark, source_of, warehouse):
    assert (
        count_column_shuffles(
            spark, source_of, "description", "staging_load", warehouse
        )
        < 0.5
    )
    assert spark.read.parquet(f"{warehouse}/stg_transactions").count() == 4_000


def test_fact_transactions_deduplicates_without_extra_full_row_shuffle(
    spark, configure, source_of, warehouse
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        1
        < count_column_shuffles(
            spark, source_of, "counterparty_name", "fact_transactions", warehouse
        )
        < 2.5
    )
    assert spark.read.parquet(f"{warehouse}/fact_transactions").count() == 4_000


def test_lineage_trace_does_not_collect_edges_to_driver(spark, wide_lineage):
    assert (
        total_driver_result_bytes(
            collect_task_metrics(
                spark, "lineage_trace", wide_lineage, "core_banking.days"
            )
        )
        < 100_000
    )
