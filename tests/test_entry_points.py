"""Tests for the CLI and the read-only SQL gateway."""

import json

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.questions import get_rejection_reason, run_statements
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    "statement",
    [
        "  select 'drop' AS created",
        "SELECT \"it's\", 'a \\' delete', updated_at FROM alerts",
        "WITH t AS (SELECT 1) SELECT * FROM t",
    ],
)
def test_read_only_statements_are_allowed(statement):
    assert get_rejection_reason(statement) is None


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "SELECTED",
        "SET spark.sql.ansi.enabled = false",
        "WITH t AS (SELECT 1) insert INTO x SELECT * FROM t",
        "SELECT 1; DROP TABLE x",
        "WITH t AS (SELECT 1) /* ' */ INSERT INTO x SELECT 1 -- '",
        "WITH `'` AS (SELECT r'\\') INSERT INTO x SELECT ''",
    ],
)
def test_write_and_invalid_statements_are_rejected(statement):
    assert get_rejection_reason(statement)


def test_write_that_bypasses_keyword_check_is_not_executed(spark, empty, tmp_path):
    output_dir = tmp_path / "written"
    statement = f"""WITH t AS (SELECT 1) /* /* */ ' */ INSERT OVERWRITE DIRECTORY "{output_dir}" USING csv SELECT 1 -- '"""
    assert run_statements(spark, empty, [statement])[0].outcome != "ok"
    assert not output_dir.exists()


def test_run_statements_applies_row_limit_and_isolates_failures(
    spark, source_of, warehouse
):
    spark.range(3).write.parquet(f"{warehouse}/numbers")
    failed, truncated, complete, deduplicated = run_statements(
        spark,
        source_of(bank_transactions=[{"txn_id": 1}] * 2),
        [
            "SELECT 1 / 0",
            "SELECT * FROM numbers ORDER BY id DESC;",
            "SELECT txn_id FROM BANK_TRANSACTIONS",
            "SELECT count(*) FROM transactions",
        ],
        warehouse,
        row_limit=2,
    )
    assert failed.outcome == "error" and "DIVIDE_BY_ZERO" in failed.message
    assert (truncated.columns, truncated.rows, truncated.truncated) == (
        ["id"],
        [(2,), (1,)],
        True,
    )
    assert (len(complete.rows), complete.truncated, deduplicated.rows) == (
        2,
        False,
        [(1,)],
    )
    assert not spark.catalog.tableExists("transactions")


def test_statements_read_latest_snapshot_and_all_incremental_batches(
    spark, empty, warehouse
):
    for partition_no in (1, 2):
        spark.range(partition_no).write.parquet(
            f"{warehouse}/state/snapshot={partition_no}"
        )
        spark.range(partition_no).write.parquet(
            f"{warehouse}/events/batch_no={partition_no}"
        )
    results = run_statements(
        spark,
        empty,
        ["SELECT count(*) FROM state", "SELECT count(*) FROM events"],
        warehouse,
    )
    assert [result.rows for result in results] == [[(2,)], [(3,)]]


def test_sql_command_prints_json(source_of, capsys):
    assert (
        main(
            ["sql", "--source", source_of(payments=[{}]), "SELECT amount FROM payments"]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["rows"] == [["10.00"]]


def test_cli_options_are_passed_to_job(spark, source_of, tmp_path):
    source = source_of(
        bank_accounts=[{}], bank_transactions=[{"amount": 9}, {"amount": 10}]
    )
    output = tmp_path / "out"
    assert (
        main(
            [
                "aml_large_amounts",
                "--source",
                source,
                "--reporting-amount",
                "9.5",
                "--output",
                str(output),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(output)), "txn_id") == [(2,)]


def test_cli_parses_key_value_pairs_into_mapping(spark, source_of, tmp_path):
    source = source_of(treasury_records=[{"asset_class": "gold", "market_value": 100}])
    output = str(tmp_path / "out")
    assert (
        main(
            [
                "liquidity_haircut",
                "--source",
                source,
                "--haircuts",
                "gold=12.5",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output), "adjusted_value") == [
        (87.5,)
    ]


def test_failed_check_returns_nonzero_exit_code(source_of, empty):
    assert main(["dq_referential_integrity", "--source", empty]) == 0
    assert (
        main(["dq_referential_integrity", "--source", source_of(bank_accounts=[{}])])
        == 1
    )


def test_failed_load_logs_step_to_resume_from(spark, tmp_path, caplog):
    assert (
        main(
            [
                "warehouse_build",
                "--source",
                str(tmp_path / "nothing"),
                "--target",
                str(tmp_path / "target"),
            ]
        )
        == 1
    )
    assert "resume from step 1" in caplog.text
