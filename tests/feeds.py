"""Builders for small test feeds. Rows specify only the columns under test; required columns get default values."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import FEED_SCHEMAS

DAY = date(2024, 12, 2)
NOON = datetime(2024, 12, 2, 12)
YEAR_END = date(2024, 12, 31)
LAST_BATCH = datetime(2025, 1, 1, 2)

FEED_DEFAULTS = {
    "bank_transactions": {
        "account_id": 1,
        "txn_date": DAY,
        "txn_timestamp": NOON,
        "value_date": DAY,
        "amount": 10,
        "currency": "GBP",
        "txn_type": "salary",
        "status": "completed",
    },
    "bank_customers": {
        "extract_date": YEAR_END,
        "customer_ref": "C",
        "customer_type": "personal",
        "full_name": "Test Customer",
        "kyc_status": "verified",
        "is_active": True,
        "onboarded_date": date(2020, 1, 1),
    },
    "bank_accounts": {
        "extract_date": YEAR_END,
        "customer_id": 1,
        "product_id": 1,
        "account_number": "00000000",
        "sort_code": "000000",
        "status": "active",
        "currency": "GBP",
        "opening_balance": 0,
        "opened_date": date(2020, 1, 1),
    },
    "gl_entries": {
        "journal_id": "J1",
        "batch_id": "B1",
        "entry_date": DAY,
        "posting_date": DAY,
        "account_code": "4000",
        "debit_amount": 0,
        "credit_amount": 0,
        "currency": "GBP",
        "is_manual": False,
    },
    "payments": {
        "record_type": "instruction",
        "account_id": 1,
        "scheme_id": 1,
        "payment_ts": NOON,
        "amount": 10,
        "currency": "GBP",
        "status": "settled",
    },
    "payment_mandates": {
        "mandate_type": "standing_order",
        "account_id": 1,
        "payee_name": "Test Payee",
        "currency": "GBP",
        "start_date": DAY,
        "status": "active",
    },
    "mandate_collections": {
        "mandate_id": 1,
        "collection_date": DAY,
        "status": "collected",
    },
    "aml_alerts": {
        "customer_id": 1,
        "alert_date": NOON,
        "alert_type": "structuring",
        "rule_id": "R1",
        "status": "open",
        "updated_at": NOON,
    },
    "risk_records": {
        "record_type": "credit_score",
        "customer_id": 1,
        "record_date": DAY,
    },
    "crm_records": {"record_type": "interaction", "customer_id": 1, "record_ts": NOON},
    "treasury_records": {"record_type": "liquidity", "record_date": DAY},
    "customer_residences": {"customer_id": 1, "country_id": 1, "valid_from": DAY},
    "countries": {"country_code": "XA", "country_name": "Test Country"},
    "reference_data": {
        "ref_type": "product",
        "code": "P1",
        "name": "Test Code",
        "is_active": True,
    },
    "catalog_entries": {"entry_type": "dataset", "name": "crm.unit.table"},
    "ontology_triples": {"is_literal": False, "source_file": "concepts"},
}


def write_feed(path: Path, feed: str, rows: list[dict]) -> None:
    """Write a feed to one Parquet file. IDs default to the 1-based row number, and decimals may be given as strings."""
    schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[feed]))
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    records = []
    for row_number, row in enumerate(rows, 1):
        assert set(row) <= set(
            schema.names
        ), f"{feed} has no {set(row) - set(schema.names)}"
        row = {
            schema.names[0]: row_number,
            "ingested_at": LAST_BATCH,
            **FEED_DEFAULTS[feed],
            **row,
        }
        records.append(
            {
                name: value and Decimal(value) if name in decimal_cols else value
                for name, value in row.items()
            }
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    """Write all feeds to a source folder and return its path. Omitted feeds are written with no rows."""
    assert set(feeds) <= set(FEED_SCHEMAS)
    for feed in FEED_SCHEMAS:
        write_feed(folder / f"{feed}.parquet", feed, feeds.get(feed, []))
    return str(folder)
