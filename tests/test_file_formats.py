import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, inline

from tallyhouse.sources.files import (
    CSV_WRITE_OPTIONS,
    export_catalog_documents,
    load_catalog_documents,
    load_transaction_files,
)
from tests.comparing import collect_sorted_rows

CSV_HEADER = (
    "txn_id,account_id,txn_date,txn_timestamp,value_date,amount,currency,txn_type,description,counterparty_name,"
    "counterparty_account,counterparty_sort_code,channel,reference,status,ingested_at"
)


def make_csv_line(txn_id="1", amount="9.50", channel="atm", description="") -> str:
    date_fields = "2024-07-01,2024-07-01 10:00:00,2024-07-01"
    return f"{txn_id},7,{date_fields},{amount},GBP,fee,{description},,,,{channel},,completed,2024-07-02T02:00:00"


def write_csv_file(directory: Path, filename: str, *lines: str) -> str:
    directory.mkdir(exist_ok=True)
    (directory / filename).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def test_csv_round_trip_preserves_strings(spark, source_of, tmp_path, warehouse):
    # Synthetic strings chosen to cover CSV edge cases.
    tokens = [
        "",
        " ",
        "\t",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\x00",
        "\ufeff",
        "#",
        "NULL",
        "😀",
    ]
    descriptions = [
        None,
        "x" * 100_000,
        *(a + b + c for a in tokens for b in tokens for c in tokens),
    ]
    source = source_of(
        bank_transactions=[{"description": text} for text in descriptions]
    )
    source_df = spark.read.parquet(f"{source}/bank_transactions.parquet")
    source_df.write.options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", 1000).csv(
        str(tmp_path / "csv")
    )
    load_transaction_files(spark, str(tmp_path / "csv"), warehouse)
    too_long_df = spark.read.parquet(f"{warehouse}/transactions_quarantine")
    assert collect_sorted_rows(too_long_df, "failed_rules", "unparsed_line") == [
        (["description"], None)
    ]
    stored_df = spark.read.parquet(f"{warehouse}/transactions_loaded").union(
        too_long_df.select(*source_df.columns)
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(source_df)


def test_invalid_lines_are_quarantined_and_files_load_once(spark, tmp_path, warehouse):
    # Synthetic lines, deliberately corrupted.
    invalid_lines = [
        make_csv_line("2", amount="lots"),
        make_csv_line(""),
        make_csv_line("4", channel="ATM"),
        make_csv_line("5") + ",extra",
    ]
    landing_dir = write_csv_file(
        tmp_path / "csv",
        "monday.csv",
        CSV_HEADER,
        make_csv_line(),
        make_csv_line(),
        *invalid_lines,
    )
    load_transaction_files(spark, landing_dir, warehouse)
    write_csv_file(
        tmp_path / "csv", "tuesday.csv", CSV_HEADER, make_csv_line(), make_csv_line("6")
    )
    assert collect_sorted_rows(
        load_transaction_files(spark, landing_dir, warehouse),
        "txn_id",
        "destination",
        "failed_rules",
    ) == [
        (None, "quarantine", ["missing_txn_id"]),
        (1, "loaded", []),
        (2, "quarantine", ["unparsable", "missing_amount"]),
        (4, "quarantine", ["channel"]),
        (5, "quarantine", ["unparsable"]),
        (6, "loaded", []),
    ]
    quarantine_df = spark.read.parquet(f"{warehouse}/transactions_quarantine")
    assert "lots" in quarantine_df.where(col("txn_id") == 2).first().unparsed_line


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    swapped_header = CSV_HEADER.replace("txn_id,account_id", "account_id,txn_id")
    landing_dir = write_csv_file(
        tmp_path / "csv", "swapped.csv", swapped_header, make_csv_line()
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_transaction_files(spark, landing_dir)


def test_json_round_trip_preserves_datasets(spark, awkward, tmp_path, warehouse):
    catalog_df = spark.read.parquet(f"{awkward}/catalog_entries.parquet")
    export_catalog_documents(catalog_df, str(tmp_path / "json"), per_document=5)
    files = [path for path in (tmp_path / "json").glob("part-*") if path.stat().st_size]
    assert len(files) > 1 and all(
        json.loads(path.read_text())["datasets"] for path in files
    )
    load_catalog_documents(spark, str(tmp_path / "json"), warehouse)
    loaded_df = spark.read.parquet(f"{warehouse}/catalog_documents").select(
        inline("datasets")
    )
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        catalog_df.where(col("entry_type") == "dataset"), *loaded_df.columns
    )


def test_unreadable_documents_are_reported_and_valid_ones_loaded(
    spark, tmp_path, warehouse
):
    # Synthetic documents, deliberately corrupted.
    write_csv_file(tmp_path / "json", "cut_off.json", '{"datasets": [{"name": "a.b"')
    write_csv_file(tmp_path / "json", "other.json", '{"owners": []}')
    dataset_json = '{"name": "crm.cards", "tags": ["b", null, "a", "b"]}'
    landing_dir = write_csv_file(
        tmp_path / "json", "good.json", '{"datasets": [', dataset_json, "]}"
    )
    flattened_df = load_catalog_documents(spark, landing_dir, warehouse)
    assert collect_sorted_rows(
        flattened_df, "schema_name", "position", "dataset_tags", "column_tags"
    ) == [("crm", 0, ["a", "b"], [])]
    unreadable_rows = collect_sorted_rows(
        spark.read.parquet(f"{warehouse}/catalog_unreadable")
    )
    assert [Path(file).name for (file,) in unreadable_rows] == [
        "cut_off.json",
        "other.json",
    ]
