"""Acceptance scenarios that check the platform can answer the questions data stewards and analysts rely on.

Each scenario runs one of the platform's jobs and aggregates the result to a single metric. That metric must match
either a control value, computed independently from the source tables, or an expected value supplied by the caller.
An empty result never passes, and some results must also mention specific datasets.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import cache, partial
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    rank,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from tallyhouse.compliance.customers import (
    complaint_and_alert_score,
    high_risk_exposure,
)
from tallyhouse.compliance.investigations import alerts_quarter_drivers
from tallyhouse.defaults import BALANCE_TOLERANCE, REPORT_DATE, RUN_TIME
from tallyhouse.finance.ledger import gl_imbalances
from tallyhouse.governance import lineage, ontology
from tallyhouse.governance.catalog import (
    Search,
    catalog_owners,
    find_datasets,
    glossary_quality_search,
)
from tallyhouse.operators.graph import find_reachable_nodes
from tallyhouse.quality.checks import (
    load_assertion_subject,
    current_records,
    run_checks_concurrently,
)
from tallyhouse.quality.profiling import dq_stale_datasets, zero_amount_breakdown
from tallyhouse.sources import schemas
from tallyhouse.storage import new_scratch_path

SCENARIO_RESULTS_SCHEMA = """
    category string, scenario string, question string, answer_rows bigint, measured double, expected double,
    missing_mentions array<string>, status string"""

# Spark estimates a catalogue scan from its compressed size, before arrays are exploded, and would broadcast large
# parts of it in dozens of joins. These settings only allow AQE to broadcast data that is very small at runtime.
LIMITED_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256k",
}


class Scenario(NamedTuple):
    """An acceptance check: ``answer`` must contain all ``mentions``, and ``measure`` be in range and match ``control``.

    ``measure`` aggregates the answer and ``control_measure`` aggregates the control query. Both default to the
    row count.
    """

    name: str
    question: str
    answer: Callable[[], DataFrame]
    control: Callable[[], DataFrame] | None = None
    mentions: tuple[str, ...] = ()
    measure: Column | None = None
    control_measure: Column | None = None
    least: float = 1
    most: float = math.inf


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with ``settings`` applied, leaving the caller's configuration unchanged."""
    session = spark.newSession()
    for key, value in dict(
        {**spark.conf.getAll, **settings}.items() - session.conf.getAll.items()
    ).items():
        session.conf.set(key, value)
    return session


def build_catalogue_scenarios(
    spark: SparkSession, source: str
) -> dict[str, list[Scenario]]:
    """Build the catalogue, lineage and ontology scenarios by category. Lineage traversals run lazily, on first use."""
    spark = clone_session(spark, LIMITED_BROADCAST_CONF)
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    triples = spark.read.schema(schemas.TRIPLES_SCHEMA).parquet(
        f"{source}/ontology_triples.parquet"
    )

    name = col("name")
    entry_type = col("entry_type")
    datasets = catalog.where(entry_type == "dataset")
    edges = (
        catalog.where(entry_type == "flow")
        .select(inline("edges"))
        .where(col("upstream") != col("downstream"))
    )
    nodes = edges.select(explode(array(*lineage.EDGE_COLUMNS)).alias("name"))
    is_report = name.startswith(lineage.REPORT_PREFIX)
    age = lit(RUN_TIME.isoformat()).cast("timestamp_ntz") - col("last_modified")
    stale_datasets = datasets.where(age.isNull() | (age > lit(timedelta(days=1))))

    def get_tagged_datasets(tag: str) -> DataFrame:
        return (
            datasets.select(name, explode("tags").alias("tag"))
            .where(col("tag") == tag)
            .select(name)
            .distinct()
        )

    def search_by_tags(*tags: str) -> DataFrame:
        return find_datasets(spark, source, Search("", tags, "all")).withColumnRenamed(
            "dataset", "name"
        )

    def get_predicate_pairs(predicate: str, *columns: str) -> DataFrame:
        return (
            triples.where(col("pred") == predicate)
            .select("subj", "obj")
            .distinct()
            .toDF(*columns)
        )

    traversals = {
        "liquidity": (
            "downstream",
            "upstream",
            nodes.where(is_report & name.contains("liquidity")),
        ),
        "regulatory": (
            "downstream",
            "upstream",
            get_tagged_datasets(lineage.REGULATORY_TAG).where(is_report),
        ),
        "risk": ("upstream", "downstream", nodes.where(name.startswith("risk."))),
        "core_banking": (
            "upstream",
            "downstream",
            nodes.where(name.startswith("core_banking.")),
        ),
    }

    locks = {traversal: Lock() for traversal in traversals}

    @cache
    def run_traversal(traversal: str) -> DataFrame:
        src_col, dst_col, start_nodes = traversals[traversal]
        reachable = find_reachable_nodes(
            edges.select(src_col, dst_col), start_nodes, nearest_only=True
        )
        return reachable.where(col("depth") > 0).select(col("node").alias("name"))

    def get_reachable(traversal: str) -> DataFrame:
        """Return the cached traversal result. Scenarios run concurrently, so a lock ensures it is computed once."""
        with locks[traversal]:
            return run_traversal(traversal)

    def build_traversal_control(traversal: str) -> DataFrame:
        """Expand the start and reachable nodes by one hop with a plain join, which must reproduce the reachable set."""
        src_col, dst_col, start_nodes = traversals[traversal]
        outgoing_edges = edges.join(
            get_reachable(traversal).union(start_nodes),
            col(src_col) == name,
            "left_semi",
        )
        return outgoing_edges.select(col(dst_col).alias("name")).subtract(start_nodes)

    def get_declared_relations() -> DataFrame:
        relations = get_predicate_pairs("rdf:type", "property", "type").where(
            col("type") == "owl:ObjectProperty"
        )
        domains = get_predicate_pairs("rdfs:domain", "property", "concept")
        ranges = get_predicate_pairs("rdfs:range", "property", "related")
        return relations.join(domains, "property").join(ranges, "property")

    dataset_columns = datasets.select(name, explode("dataset_columns").alias("column"))
    pii_column_datasets = dataset_columns.where(
        array_contains("column.tags", lineage.PERSONAL_DATA_TAG)
    ).select(name)
    terms = catalog.where(entry_type == "term").select(
        name.alias("term"), explode("targets").alias("name")
    )
    mappings = get_predicate_pairs("map:physicalMapping", "concept", "mapping")
    concept_datasets = mappings.join(
        get_predicate_pairs("map:dataset", "mapping", "name"), "mapping"
    )
    owner_targets = catalog.where(entry_type == "owner").select(
        explode("targets").alias("name")
    )
    concept_patterns = [
        "?concept map:physicalMapping ?node",
        "?node map:dataset ?name",
        "?concept rdfs:comment ?text",
    ]
    return {
        "discovery": [
            Scenario(
                "personal_data",
                "Where is personal data kept?",
                lambda: lineage.pii_propagation(spark, source).where(col("depth") == 0),
                lambda: get_tagged_datasets(lineage.PERSONAL_DATA_TAG)
                .union(pii_column_datasets)
                .distinct(),
                mentions=("core_banking.", "crm."),
            ),
            Scenario(
                "named_owners",
                "Who answers for each dataset, and how many have an owner of their own?",
                lambda: catalog_owners(spark, source).dropna(subset="owner_name"),
                lambda: datasets.select(name).intersect(owner_targets),
                mentions=("risk.",),
                measure=count_distinct(
                    when(col("match_kind") == "exact", col("dataset"))
                ),
            ),
            Scenario(
                "liquidity_inputs",
                "What goes into the liquidity reports?",
                partial(get_reachable, "liquidity"),
                partial(build_traversal_control, "liquidity"),
                mentions=("treasury.",),
            ),
            Scenario(
                "regulatory_terms",
                "Which glossary terms point at regulatory datasets?",
                lambda: terms.join(
                    search_by_tags(lineage.REGULATORY_TAG), "name", "left_semi"
                ),
                lambda: terms.join(get_tagged_datasets(lineage.REGULATORY_TAG), "name"),
            ),
            Scenario(
                "sensitive_and_regulatory",
                "Which datasets are sensitive and regulatory at once?",
                lambda: search_by_tags("Sensitive", lineage.REGULATORY_TAG)
                .select(name)
                .distinct(),
                lambda: get_tagged_datasets("Sensitive").intersect(
                    get_tagged_datasets(lineage.REGULATORY_TAG)
                ),
                mentions=("risk.",),
            ),
        ],
        "quality": [
            Scenario(
                "failing_checks",
                "Which recorded quality checks are failing?",
                lambda: glossary_quality_search(spark, source, ["failing"]),
                lambda: catalog.where(
                    (entry_type == "assertion") & (col("status") == "FAIL")
                ),
            ),
            Scenario(
                "week_old_data",
                "What has gone a week without a refresh?",
                lambda: dq_stale_datasets(spark, source).where(
                    col("staleness") == "over_7_days"
                ),
                lambda: datasets.where(age > lit(timedelta(days=7))),
                mentions=("risk_records.credit_score", "risk_records.assessment"),
                measure=count_if(col("origin") == "catalog"),
            ),
        ],
        "concepts": [
            Scenario(
                "concept_meanings",
                "What do the stored concepts mean?",
                lambda: ontology.ontology_match(spark, source, concept_patterns),
                lambda: concept_datasets.join(
                    get_predicate_pairs("rdfs:comment", "concept", "text"), "concept"
                ),
            ),
            Scenario(
                "concept_relations",
                "Which relations do concepts declare, and do their subclasses inherit them?",
                lambda: ontology.concept_relations(spark, source),
                get_declared_relations,
                mentions=('"depth":1',),
                measure=count_if(col("depth") == 0),
            ),
            Scenario(
                "concept_storage",
                "Which catalogued datasets store each concept?",
                lambda: ontology.concept_to_tables(spark, source).where(
                    col("dataset_known")
                ),
                lambda: concept_datasets.join(datasets, "name", "left_semi"),
            ),
            Scenario(
                "regulatory_reports",
                "What are the regulatory reports made from?",
                partial(get_reachable, "regulatory"),
                partial(build_traversal_control, "regulatory"),
                mentions=("warehouse_core.",),
            ),
        ],
        "analysis": [
            Scenario(
                "risk_data_to_reports",
                "Where does risk data travel in the warehouse?",
                partial(get_reachable, "risk"),
                partial(build_traversal_control, "risk"),
                mentions=("warehouse_staging.", "warehouse_reporting."),
            ),
            Scenario(
                "stale_liquidity_inputs",
                "Which inputs of the liquidity reports are not known to be fresh?",
                lambda: get_reachable("liquidity").join(
                    dq_stale_datasets(spark, source), "name", "left_semi"
                ),
                lambda: get_reachable("liquidity").intersect(
                    stale_datasets.select(name)
                ),
            ),
        ],
        "impact": [
            Scenario(
                "core_banking_change",
                "Which reports would a change in core banking reach?",
                lambda: get_reachable("core_banking").where(is_report),
                lambda: build_traversal_control("core_banking").where(is_report),
            ),
            Scenario(
                "sort_code_retirement",
                "What depends on the sort code column?",
                lambda: lineage.column_impact(spark, source),
                lambda: edges.join(
                    dataset_columns.where(col("column.name") == "sort_code"),
                    col("upstream") == name,
                ),
                measure=F.sum(size("consumers")),
                control_measure=count_distinct(*lineage.EDGE_COLUMNS),
            ),
            Scenario(
                "untraced_reports",
                "Which reports have no recorded source?",
                lambda: lineage.lineage_gaps(spark, source).where(col("is_report")),
                lambda: datasets.where(is_report)
                .select(name)
                .subtract(edges.select("downstream")),
            ),
            Scenario(
                "risk_outage",
                "Which reports and deadlines would an outage of the risk system endanger?",
                lambda: lineage.report_sla_impact(spark, source),
                lambda: get_reachable("risk").where(is_report),
                mentions=("earliest_sla",),
            ),
        ],
    }


def build_bank_scenarios(spark: SparkSession, source: str) -> dict[str, list[Scenario]]:
    """Build the banking data scenarios by category. They are expected to detect the known defects in the data."""
    read_records = partial(current_records, spark, source)

    def count_postcodes() -> DataFrame:
        postcodes = col("addresses.postcode")
        counts = read_records("customers").select(
            array_size(postcodes), array_size(array_compact(postcodes))
        )
        return counts.toDF("all", "given")

    def find_unbalanced_batches() -> DataFrame:
        batch_totals = (
            read_records("ledger_lines")
            .groupBy("batch_id")
            .sum("debit_amount", "credit_amount")
            .toDF("id", "dr", "cr")
        )
        return batch_totals.where(F.abs(col("dr") - col("cr")) > BALANCE_TOLERANCE)

    def compute_high_risk_loan_balances() -> DataFrame:
        loan_products = read_records("products").where(
            col("category").isin(*schemas.LOAN_CATEGORIES)
        )
        loans = (
            read_records("accounts")
            .join(
                read_records("customers").where(col("risk_rating") == "high"),
                "customer_id",
                "left_semi",
            )
            .join(loan_products, col("product_id") == col("ref_id"), "left_semi")
        )
        completed_txns = read_records("transactions").where(
            (col("status") == "completed") & (col("txn_date") <= REPORT_DATE)
        )
        entries = completed_txns.join(loans, "account_id", "left_semi").select(
            "account_id", "amount"
        )
        entries = entries.union(loans.select("account_id", "opening_balance"))
        return (
            entries.groupBy("account_id")
            .agg((-F.sum("amount")).alias("owed"))
            .where(col("owed") > 0)
        )

    def get_scores_with_complaint_and_alert() -> DataFrame:
        recency_window = Window.partitionBy("customer_id").orderBy(
            desc("record_date"), desc("record_id")
        )
        scores = (
            read_records("credit_scores")
            .where(col("is_current"))
            .withColumn("recency", rank().over(recency_window))
        )
        for table in ("customers", "complaints", "alerts"):
            scores = scores.join(
                read_records(table).select("customer_id").distinct(), "customer_id"
            )
        is_valid_score = col("score_value").between(
            schemas.LOWEST_SCORE, schemas.HIGHEST_SCORE
        )
        return scores.where((col("recency") == 1) & is_valid_score)

    return {
        "quality": [
            Scenario(
                "missing_postcodes",
                "What share of addresses lacks a postcode?",
                lambda: load_assertion_subject(spark, source, "addresses"),
                count_postcodes,
                measure=100 * avg(col("postcode").isNull().cast("int")),
                control_measure=100 - try_divide(100 * F.sum("given"), F.sum("all")),
                least=0,
                most=5,
            ),
            Scenario(
                "ledger_imbalances",
                "By how much are ledger batches out of balance?",
                lambda: gl_imbalances(spark, source).where(col("level") == "batch"),
                find_unbalanced_batches,
                measure=F.sum(F.abs("imbalance")),
                control_measure=F.sum(F.abs(col("dr") - col("cr"))),
                least=float(BALANCE_TOLERANCE),
            ),
            Scenario(
                "orphan_accounts",
                "How many accounts have no known owner?",
                lambda: load_assertion_subject(spark, source, "unknown_owners"),
                lambda: read_records("accounts").join(
                    read_records("customers"), "customer_id", "left_anti"
                ),
                measure=F.sum("owned"),
            ),
            Scenario(
                "zero_amounts",
                "How many transactions move no money, and where do they arise?",
                lambda: zero_amount_breakdown(spark, source),
                lambda: read_records("bank_transactions")
                .where(col("amount") == 0)
                .select("txn_id")
                .distinct(),
                measure=F.sum("zero_count"),
            ),
        ],
        "analysis": [
            Scenario(
                "high_risk_lending",
                "How much do high-risk customers owe on loans?",
                lambda: high_risk_exposure(spark, source),
                compute_high_risk_loan_balances,
                measure=F.sum("total_outstanding"),
                control_measure=F.sum("owed"),
            ),
            Scenario(
                "alert_trend",
                "Which alert type grew most from one quarter to the next, with every alert counted?",
                lambda: alerts_quarter_drivers(spark, source),
                lambda: read_records("aml_alerts").select("alert_id").distinct(),
                mentions=('"driver_rank":1',),
                measure=F.sum("alert_count"),
            ),
            Scenario(
                "complaining_alerted_customers",
                "How creditworthy are customers with both a complaint and an alert?",
                lambda: complaint_and_alert_score(spark, source),
                get_scores_with_complaint_and_alert,
                measure=avg("credit_score"),
                control_measure=avg("score_value"),
            ),
        ],
    }


def scenario_suite_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    only: Sequence[str] = (),
    expected: Mapping[str, float] | None = None,
    must_mention: Mapping[str, str] | None = None,
    scenarios: Mapping[str, Sequence[Scenario]] | None = None,
) -> DataFrame:
    """Run all acceptance scenarios, or the categories and scenarios in ``only``, and report PASS or FAIL for each.

    ``expected`` maps a scenario name to a value that overrides its control, and ``must_mention`` to a dataset that
    must appear in its result. Results are computed and aggregated on the cluster, so only a few metrics are collected.
    """
    target = target or new_scratch_path(spark)
    expected, must_mention = dict(expected or {}), dict(must_mention or {})
    suites = (
        [scenarios]
        if scenarios
        else [
            build_catalogue_scenarios(spark, source),
            build_bank_scenarios(spark, source),
        ]
    )
    all_scenarios = [
        (category, scenario)
        for suite in suites
        for category in suite
        for scenario in suite[category]
    ]
    if unknown := {*only, *expected, *must_mention} - {
        key for pair in all_scenarios for key in (pair[0], pair[1].name)
    }:
        raise ValueError(f"there is no category or scenario among {sorted(unknown)}")
    categories = {
        s.name: category
        for category, s in all_scenarios
        if not only or category in only or s.name in only
    }
    selected = {
        scenario.name: scenario
        for _, scenario in all_scenarios
        if scenario.name in categories
    }
    for name in selected.keys() & must_mention.keys():
        selected[name] = selected[name]._replace(
            mentions=(*selected[name].mentions, must_mention[name])
        )

    def build_metrics_query(task: tuple[str, str]) -> DataFrame:
        query_type, scenario = task[0], selected[task[1]]
        measure = (
            scenario.control_measure if query_type == "control" else scenario.measure
        )
        metric = (F.count("*") if measure is None else measure).cast("double")
        if query_type == "control":
            return scenario.control().agg(metric)
        answer_df = scenario.answer()
        row_json = to_json(struct(*answer_df.columns))
        return answer_df.agg(
            F.count("*"),
            metric,
            *(count_if(row_json.contains(term)) for term in scenario.mentions),
        )

    control_names = [
        name
        for name, scenario in selected.items()
        if scenario.control and name not in expected
    ]
    metrics = run_checks_concurrently(
        spark,
        [*(("answer", n) for n in selected), *(("control", n) for n in control_names)],
        build_metrics_query,
    )
    expected |= {
        name: metrics.get(("control", name), [None])[0] for name in control_names
    }

    rows = []
    for name, scenario in selected.items():
        row_count, measured, *mention_counts = metrics.get(
            ("answer", name), (None, None, *[0] * len(scenario.mentions))
        )
        missing_mentions = [
            term for term, count in zip(scenario.mentions, mention_counts) if not count
        ]
        expected_value = expected.get(name, measured)
        is_match = None not in (measured, expected_value) and math.isclose(
            measured, expected_value, rel_tol=0, abs_tol=1e-6
        )
        rows.append(
            {
                "category": categories[name],
                "scenario": name,
                "question": scenario.question,
                "answer_rows": row_count,
                "measured": measured,
                "expected": expected.get(name),
                "missing_mentions": missing_mentions,
                "status": (
                    "PASS"
                    if is_match
                    and scenario.least <= measured <= scenario.most
                    and not missing_mentions
                    else "FAIL"
                ),
            }
        )
    results = spark.createDataFrame(pa.Table.from_pylist(rows), SCENARIO_RESULTS_SCHEMA)
    results.coalesce(1).write.mode("overwrite").parquet(f"{target}/scenario_results")
    return spark.read.parquet(f"{target}/scenario_results")
