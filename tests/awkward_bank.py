"""Generator for a small bank dataset of edge cases: ties, boundary values, nulls, duplicates, cycles and dirty text.

All names, numbers and addresses are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.compliance.customers import CONSENT_TYPES
from tallyhouse.sources import schemas

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    'say "hi"',
    "a,b",
    "(x)",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    " pad ",
    "é😀",
]
NAMES = [
    "Ann Lee",
    " ANN  LEE ",
    "Anne Leigh",
    "ann",
    "Bo",
    "Émile Zoë",
    "emile zoe",
    "李小龙",
    "😀😀😀x",
    "",
    " ",
]
AMOUNTS = "0 0.01 0.05 10 33.33 999.99 1000 4499.99 4500 5000 5000.01 8100 8999.99 9000 9999.99 10000 250000".split()
SCORES = [None, -1, 0, 299, 300, 499, 500, 649, 650, 699, 700, 799, 800, 999, 1000]
FLAGS = [True, True, False, None]
EXTRACT_DATES = [
    date(2024, 9, 30),
    date(2024, 10, 31),
    date(2024, 11, 15),
    date(2024, 11, 30),
    date(2024, 12, 31),
]
DAYS = [date(2019, 12, 31), date(2024, 6, 30), date(2025, 1, 2)] + [
    base_date + timedelta(days=offset)
    for base_date in (date(2024, 7, 1), date(2024, 9, 27), date(2024, 12, 25))
    for offset in (0, 1, 3, 4, 6)
]
TIME_OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 30, 60, 150, 1439)
    for micros in (0, 0, 1)
]
DELAYS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 28, 168, 900)
    for micros in (0, 1)
]
PRODUCT_CATEGORIES = [
    *schemas.LENDING_CATEGORIES,
    "current_account",
    "business_current",
    None,
]
ASSET_CLASSES = [
    None,
    "cash_central_bank",
    "level_1_hqla",
    "level_2a_hqla",
    "level_2b_hqla",
    "x",
]
LEDGER_CODES = [f"{prefix}00" for prefix in range(10, 26)]
SCHEMA_NAMES = [
    "risk",
    "crm",
    "warehouse_staging",
    "warehouse_core",
    "warehouse_reporting",
    "warehouseXreporting",
]
TABLE_NAMES = ["u1.stg_a", "u1.Customer", "u2.stg_a", "u2.Customer"]
DATASETS = [f"{schema}.{table}" for schema in SCHEMA_NAMES for table in TABLE_NAMES]
DATASETS += ["nodots", "risk.", "*", "crm.*", "é.😀.ﬀ"]
TAGS = ["PII", "pii", "Regulatory", "Financial", "Sensitive", "é", None]
COLUMN_NAMES = ["sort_code", "Sort_Code", "amount", "😀", "ﬀ", None]
DESCRIPTIONS = [
    None,
    "",
    "Customer LEDGER",
    "liquidity risk",
    "stgXa",
    "100% quality issues",
]
CONCEPTS = [f"ex:{name}" for name in "ABCDEFGHIJ😀ﬀ"]


class EdgeCaseBankGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.customer_ids = [-(2**62), 0, *range(1, 19), 2**62]
        self.account_ids = [-5, *range(1, 45), 2**62]

    def feeds(self) -> dict[str, list[dict]]:
        return {
            "bank_transactions": self._repeated(
                self._many(self.transaction, "txn_id", 900)
            ),
            "bank_customers": self._extracts(
                self.customer, "customer_id", self.customer_ids[:-2]
            ),
            "bank_accounts": self._extracts(
                self.account, "account_id", self.account_ids
            ),
            "gl_entries": self._repeated(self._many(self.ledger_line, "entry_id", 400)),
            "payments": self._many(self.payment, "payment_id", 200),
            "aml_alerts": self._repeated(
                [version for alert_id in range(80) for version in self.alert(alert_id)]
            ),
            "risk_records": self._many(self.risk_record, "record_id", 250),
            "crm_records": self._repeated(
                self._many(self.crm_record, "record_id", 600)
            ),
            "treasury_records": self._many(self.treasury_record, "record_id", 150),
            "reference_data": list(self.code_tables()),
            "catalog_entries": list(self.catalog()),
            "ontology_triples": self._repeated(list(self.triples())),
            "payment_mandates": [self.mandate() for _ in range(150)],
            "mandate_collections": self._repeated(
                self._many(self.collection, "collection_id", 900)
            ),
        }

    def _many(self, make_row, id_column: str, count: int) -> list[dict]:
        return [
            {id_column: row_id, **make_row()}
            for row_id in self.random.sample(range(-10, 10 * count), count)
        ]

    def _repeated(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def _extracts(self, make_row, id_column: str, ids: list[int]) -> list[dict]:
        rows = []
        for natural_key in ids:
            row = make_row()
            for extract_date in EXTRACT_DATES:
                row = {
                    name: value if self.random.random() < 0.15 else row[name]
                    for name, value in make_row().items()
                }
                if self.random.random() < 0.85:
                    rows.append(
                        {id_column: natural_key, "extract_date": extract_date, **row}
                    )
        return rows

    def _some(self, values: list, max_size: int = 4) -> list | None:
        return (
            None
            if self.random.random() < 0.1
            else self.random.choices(values, k=self.random.randint(0, max_size))
        )

    def _moment(self) -> datetime:
        return datetime.combine(self.pick(DAYS), datetime.min.time()) + self.pick(
            TIME_OFFSETS
        )

    def _signed(self) -> Decimal:
        return Decimal(self.pick(AMOUNTS)) * self.pick([1, -1])

    def _customer_id(self) -> int:
        return self.pick(
            [1, self.pick(self.customer_ids), self.pick(self.customer_ids)]
        )

    def transaction(self) -> dict:
        txn_timestamp = self._moment()
        return {
            "account_id": self.pick(
                [1, 99, *self.random.choices(self.account_ids, k=4)]
            ),
            "txn_date": self.pick(
                [txn_timestamp.date(), txn_timestamp.date(), self.pick(DAYS)]
            ),
            "txn_timestamp": txn_timestamp,
            "amount": self._signed(),
            "txn_type": self.pick(
                [*schemas.TRANSACTION_TYPES, "SALARY", "odd__ type-x", ""]
            ),
            "description": self.pick([*TEXTS, "x" * 500, "😀" * 500, "y" * 501]),
            "counterparty_name": self.pick(TEXTS),
            "counterparty_account": self.pick([None, str(self.random.randrange(40))]),
            "counterparty_sort_code": self.pick([None, "123456", "123456", "12345"]),
            "channel": self.pick([None, "atm", "online", "unknown", "ATM", ""]),
            "status": self.pick(["completed"] * 8 + ["Completed", "failed"]),
            "ingested_at": txn_timestamp + self.pick(DELAYS),
        }

    def customer(self) -> dict:
        addresses = [
            {
                "city": self.pick(
                    [None, "London", "london", "Cardiff", "Glasgow", "Leeds", "Nowhere"]
                ),
                "postcode": self.pick(
                    [None, "", " Z9", "Z", "ZZ1 1ZZ", "zz11zz", "😀é 1"]
                ),
                "is_primary": self.pick(FLAGS),
            }
            for _ in range(4)
        ]
        return {
            "customer_type": self.pick(["personal", "business"]),
            "full_name": self.pick(NAMES + TEXTS[1:]),
            "first_name": self.pick(TEXTS),
            "date_of_birth": self.pick(
                [None, date(1960, 2, 29), date(1999, 12, 31), date(2025, 3, 1)]
            ),
            "ni_number": self.pick([*TEXTS, "abc", "😀😀😀😀"]),
            "phone_mobile": self.pick(TEXTS),
            "email": self.pick(TEXTS),
            "kyc_status": self.pick([*schemas.KYC_STATUSES, "VERIFIED", ""]),
            "risk_rating": self.pick([None, "", "high", "high", "High", "low"]),
            "customer_segment": self.pick(
                [None, "", " ", "student", "Student", "high_net_worth", "no_such"]
            ),
            "is_active": self.pick([True, True, True, False]),
            "onboarded_date": self.pick(DAYS),
            "addresses": self._some([*addresses, None]),
            "ingested_at": self._moment(),
        }

    def account(self) -> dict:
        return {
            "customer_id": self._customer_id(),
            "product_id": self.random.randint(1, len(PRODUCT_CATEGORIES) + 1),
            "account_number": str(self.random.randrange(60)),
            "sort_code": self.pick(
                ["123456"] * 6 + ["12345", "123456\n", "١٢٣٤٥٦", ""]
            ),
            "status": self.pick(
                [*schemas.ACCOUNT_STATUSES, "active", "in_arrears", "ACTIVE", "a b"]
            ),
            "credit_limit": self.pick([None, "0", "500.50"]),
            "overdraft_limit": self.pick([None, "100"]),
            "opening_balance": self._signed(),
            "opened_date": self.pick(DAYS),
            "closed_date": self.pick([None, None, self.pick(DAYS)]),
        }

    def ledger_line(self) -> dict:
        entry_date = self.pick(DAYS)
        amount = self.pick(["0.01", "0.02", "10", "10.01", self._signed()])
        debit, credit = self.pick(
            [(amount, 0), (amount, 0), (0, amount), (0, amount), (amount, amount)]
        )
        return {
            "journal_id": f"J{self.random.randrange(200)}",
            "batch_id": f"J{self.random.randrange(100)}",
            "entry_date": entry_date,
            "account_code": self.pick([*LEDGER_CODES, "unknown"]),
            "cost_centre_code": self.pick([*LEDGER_CODES[:4], None, ""]),
            "debit_amount": debit,
            "credit_amount": credit,
            "description": self.pick(TEXTS),
            "source_system": self.pick([None, "payments", "manual"]),
            "source_reference": self.pick([None, f"R{self.random.randrange(50)}"]),
            "is_manual": self.pick([True, False]),
            "ingested_at": datetime.combine(entry_date, datetime.min.time())
            + self.pick(DELAYS + TIME_OFFSETS),
        }

    def payment(self) -> dict:
        return {
            "record_type": self.pick(
                ["instruction", "instruction", "receipt", "contact"]
            ),
            "scheme_id": self.random.randint(7, 11),
            "payment_ts": self._moment(),
            "amount": self.pick(["10", "10.01", "0.01", self._signed()]),
            "currency": self.pick(["GBP", "GBP", "GBP", "gbp", "EUR", "USD", "JPY"]),
            "reference": self.pick(
                [None, *(f"R{self.random.randrange(50)}" for _ in range(3))]
            ),
            "status": self.pick(
                [
                    "sent",
                    "settled",
                    "received",
                    "applied",
                    "rejected",
                    "rejected",
                    "Settled",
                ]
            ),
            "failure_reason": self.pick([None, "unknown", "closed", ""]),
            "resolution_status": self.pick([None, "unresolved", "resolved"]),
        }

    def alert(self, alert_id: int) -> list[dict]:
        raised_at = self._moment()
        return [
            {
                "alert_id": alert_id,
                "customer_id": self._customer_id(),
                "alert_date": raised_at
                + timedelta(days=self.pick([0, 0, 0, age_days])),
                "alert_type": self.pick(["structuring", "Structuring", "large_cash"]),
                "trigger_amount": self.pick([None, self._signed()]),
                "risk_score": self.pick(
                    [None, "-0.01", "0", "70", "70.01", "100", "100.01"]
                ),
                "status": self.pick(
                    [
                        "open",
                        "closed",
                        "escalated",
                        "sar_filed",
                        "false_positive",
                        "OPEN",
                    ]
                ),
                "assigned_to": self.pick(TEXTS),
                "resolution_date": self.pick([None, self._moment()]),
                "updated_at": raised_at + timedelta(days=age_days),
                "ingested_at": raised_at + self.pick(DELAYS),
            }
            for age_days in self.random.sample(range(4), self.random.randint(1, 4))
        ]

    def risk_record(self) -> dict:
        return {
            "record_type": self.pick(
                ["credit_score"] * 2
                + ["assessment", "screening", "application", "aml_case"]
            ),
            "customer_id": self._customer_id(),
            "record_date": self.pick([*DAYS, date(2024, 1, 1), date(2023, 12, 31)]),
            "ingested_at": self._moment(),
            "status": self.pick([None, "approved", "declined", "clear"]),
            "score_value": self.pick(SCORES),
            "is_current": self.pick(FLAGS),
            "overall_risk": self.pick([None, "low", "high", "very_high", "HIGH"]),
            "pep_status": self.pick(FLAGS),
            "requested_amount": self.pick([None, self._signed()]),
            "term_months": self.pick([None, -1, 0, 12]),
            "employment_status": self.pick(TEXTS),
            "annual_income": self.pick([None, self._signed()]),
            "affordability_ratio": self.pick([None, "0.3", "999.99"]),
            "closed_date": self.pick([None, self.pick(DAYS)]),
        }

    def crm_record(self) -> dict:
        return {
            "record_type": self.pick(
                [
                    "contact",
                    "interaction",
                    "interaction",
                    "complaint",
                    "consent",
                    "consent",
                ]
            ),
            "customer_id": self._customer_id(),
            "record_ts": self.pick([self._moment()] * 9 + [datetime(2025, 1, 1)]),
            "ingested_at": self._moment(),
            "contact_name": self.pick(TEXTS + ["tab\t", "\x0b", "\u00a0"]),
            "preferred_channel": self.pick(TEXTS),
            "assigned_branch": self.pick(TEXTS),
            "contact_id": self.pick([None, self.random.randrange(100)]),
            "resolved": self.pick(FLAGS),
            "sentiment_score": self.pick([None, None, "-0.33", "0.5"]),
            "consent_type": self.pick([*CONSENT_TYPES, None, "Profiling"]),
            "is_consented": self.pick(FLAGS),
            "withdrawal_date": self.pick(
                [None, None, datetime(2025, 1, 1), self._moment()]
            ),
        }

    def treasury_record(self) -> dict:
        return {
            "record_type": self.pick(["liquidity", "interbank", "filing"]),
            "record_date": self.pick(DAYS),
            "ingested_at": self._moment(),
            "asset_class": self.pick(ASSET_CLASSES),
            "market_value": self.pick([None, self._signed(), self.pick(AMOUNTS)]),
            "direction": self.pick([None, "lend", "borrow"]),
            "principal_amount": self.pick(
                [None, self._signed(), "182.50", "987654321012.34"]
            ),
            "interest_rate": self.pick([None, "0.01", "0.052501", "-0.005"]),
            "term_days": self.pick([None, -1, 0, 1, 3, 30, 31, 90]),
            "regulator": self.pick([None, "prudential"]),
            "frequency": self.pick([None, "daily", "Daily"]),
            "submission_deadline": self.pick([None, *DAYS]),
            "actual_submission": self.pick([None, self._moment()]),
        }

    def code_tables(self):
        for i, category in enumerate(PRODUCT_CATEGORIES):
            rate = self.pick([None, "0.05"])
            is_active = self.pick([True, False])
            yield {
                "code": f"P{i}",
                "category": category,
                "interest_rate": rate,
                "is_active": is_active,
            }
        for ref_type in ("scheme", "scheme", "branch"):
            yield {
                "ref_type": ref_type,
                "code": f"S{self.random.random()}",
                "parent_code": self.pick([None, "P0"]),
            }
        for ref_type in ("gl_account", "cost_centre"):
            for code in LEDGER_CODES:
                yield {
                    "ref_type": ref_type,
                    "code": code,
                    "name": f"{ref_type} {code}",
                    "category": self.pick(
                        [
                            "asset",
                            "asset",
                            "equity",
                            "revenue",
                            "expense",
                            "unknown",
                            None,
                        ]
                    ),
                    "subcategory": self.pick([None, "fees"]),
                    "parent_code": self.pick(
                        [None, None, None, "missing", *LEDGER_CODES]
                    ),
                    "risk_weight": self.pick([None, "0", "33.33", "150"]),
                }
        spot_rates = [
            None,
            *map(Decimal, ["0", "-1", "2", "0.000003", "1.234567", "0.4"]),
        ]
        for code in ("EUR", "USD", "GBP"):
            rates = [
                {
                    "rate_date": self.pick([None, *DAYS]),
                    "spot_rate": self.pick(spot_rates),
                }
                for _ in range(25)
            ]
            yield {"ref_type": "currency", "code": code, "rates": [*rates, None]}
        for i, name in enumerate(NAMES):
            yield {
                "ref_type": "watchlist",
                "code": f"W{i}",
                "name": name,
                "is_active": i != 2,
            }
        for i, pattern in enumerate(
            [None, "", "risk|crm", "u1", r".*\.stg_", "(", "a)(b", "é", "Risk"]
        ):
            ref_type = self.pick(["tag_rule", "owner_rule"])
            name = self.pick(TAGS[:-1])
            yield {
                "ref_type": ref_type,
                "code": f"R{i}",
                "name": name,
                "name_regex": pattern,
            }

    def catalog(self):
        for name in DATASETS[2:]:
            columns = [
                {"name": self.pick(COLUMN_NAMES), "tags": self._some(TAGS, 1)}
                for _ in range(4)
            ]
            yield {
                "name": name,
                "description": self.pick(DESCRIPTIONS),
                "domain": self.pick([None, "Finance", "FINANCE", "risk", 'é"\n']),
                "tags": self._some(TAGS, 3),
                "last_modified": self.pick(
                    [None, datetime(2024, 12, 25, 3, 30), self._moment()]
                ),
                "dataset_columns": self._some([*columns, None]),
            }
        for i in range(12):
            edges = [
                {
                    "upstream": self.pick([None, *DATASETS]),
                    "downstream": self.pick([None, *DATASETS]),
                    "schedule": self.pick(TEXTS),
                    "sla": self.pick([None, "06:00", "10:00"]),
                }
                for _ in range(8)
            ]
            targets = [
                *DATASETS[:6],
                "*",
                "risk.*",
                "crm.u1.*",
                "crm.*",
                "warehouse*",
                "crm.u*",
                ".*",
                None,
            ]
            assertion = {
                "dataset": self.pick([None, *DATASETS]),
                "status": self.pick([None, "FAIL", "fail", "PASS"]),
            }
            yield {
                "entry_type": "flow",
                "name": f"flow {i}",
                "edges": self._some([*edges, None], 9),
            }
            yield {
                "entry_type": "owner",
                "name": f"owner {i}",
                "targets": self._some(targets, 2),
            }
            yield {
                "entry_type": "gap",
                "name": DATASETS[2 * i],
                "description": self.pick(DESCRIPTIONS),
            }
            name = f"{self.pick(DESCRIPTIONS)} {i}"
            yield {
                "entry_type": "term",
                "name": name,
                "description": self.pick(DESCRIPTIONS),
                **assertion,
            }
            yield {
                "entry_type": "assertion",
                "name": name,
                "description": "stg_",
                **assertion,
            }

    def mandate(self) -> dict:
        return {
            "amount": self.pick([None, *AMOUNTS]),
            "frequency": self.pick(
                [
                    "weekly",
                    "fortnightly",
                    "monthly",
                    "quarterly",
                    "annually",
                    "Monthly",
                    None,
                ]
            ),
            "start_date": self.pick(
                [*DAYS, date(2020, 2, 29), date(2024, 1, 31), date(2026, 5, 5)]
            ),
            "end_date": self.pick([None, None, self.pick(DAYS)]),
            "status": self.pick(["active", "active", "ACTIVE", "cancelled"]),
            "status_date": self.pick([None, *DAYS]),
        }

    def collection(self) -> dict:
        status = self.pick(["collected", "collected", "COLLECTED", "unpaid"])
        return {
            "mandate_id": self.random.randrange(160),
            "collection_date": self.pick(DAYS),
            "status": status,
        }

    def triples(self):
        properties, mappings, nodes = (
            [f"{prefix}{i}" for i in range(7)] for prefix in "pmn"
        )
        urns = [
            f"{prefix}{name}"
            for name in DATASETS[:4]
            for prefix in ("", "urn:dataset:", "urn:dataset:" * 2)
        ]
        triple_patterns = [
            (CONCEPTS, "rdfs:subClassOf", CONCEPTS),
            (CONCEPTS, "rdfs:label", NAMES),
            (CONCEPTS, "rdfs:comment", TEXTS[1:]),
            (properties, "rdf:type", ["owl:ObjectProperty", "owl:DatatypeProperty"]),
            (properties, "rdfs:domain", CONCEPTS),
            (properties, "rdfs:range", CONCEPTS),
            (CONCEPTS, "map:physicalMapping", mappings),
            (mappings, "map:dataset", DATASETS),
            (mappings, "map:filter", TEXTS[1:]),
            (mappings, "map:isPrimary", ["true", "TRUE", "false"]),
            (mappings, "map:columnMapping", nodes),
            (nodes, "map:column", COLUMN_NAMES[:-1]),
            (urns, "lin:transformedTo", urns),
        ]
        for subjects, predicate, objects in triple_patterns:
            for _ in range(14):
                language = self.pick([None, "en"])
                yield {
                    "subj": self.pick(subjects),
                    "pred": predicate,
                    "obj": self.pick(objects),
                    "lang": language,
                }
