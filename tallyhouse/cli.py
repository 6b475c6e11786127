"""Command-line interface: ``python -m tallyhouse <job> --source DIR [--target DIR] [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections import abc
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tallyhouse.compliance import (
    customers,
    investigations,
    monitoring,
    nightly_monitoring,
)
from tallyhouse.finance import ledger, payments, regulatory
from tallyhouse.governance import catalog, lineage, ontology
from tallyhouse.models import behaviour, scorecards
from tallyhouse.plans import incremental, lookups, nightly, questions, scenarios
from tallyhouse.quality import checks, observed, profiling
from tallyhouse.sources import files, schemas
from tallyhouse.streaming import feeds, stateful
from tallyhouse.warehouse import dimensions, facts, history, marts, staging, statements

log = logging.getLogger(__name__)

STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single account can make up a third of a feed, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs ship no custom classes, and iterative and streaming jobs benefit from reusing cached generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state can exceed executor memory, and each micro-batch should checkpoint only its changes.
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows within each partition before the shuffle, to handle customers with many interactions.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

JOBS = {
    job.__name__: job
    for job in (
        nightly.warehouse_build,
        nightly.warehouse_resume,
        nightly.unused_folders,
        incremental.load_batch,
        incremental.warehouse_nightly_load,
        incremental.refresh_marts,
        incremental.mart_nightly_refresh,
        files.load_transaction_files,
        files.load_catalog_documents,
        staging.staging_load,
        staging.gl_incremental_extract,
        staging.reference_data_load,
        staging.txn_conform,
        dimensions.dim_customer,
        dimensions.dim_product,
        dimensions.dim_account,
        dimensions.dim_geography,
        dimensions.dim_date,
        dimensions.account_context,
        history.customer_change_detect,
        history.dim_customer_scd2,
        history.dim_account_scd2,
        history.fact_asof_account,
        history.fact_transactions_versioned,
        history.surrogate_key_assign,
        facts.fact_transactions,
        facts.bridge_customer_account,
        facts.fact_transaction_rejects,
        facts.fact_incremental_load,
        facts.fact_gl_entries,
        facts.fact_daily_balances,
        facts.txn_balance_after,
        statements.account_statements,
        statements.fetch_statement,
        lookups.fetch_transactions,
        lookups.fetch_customer_transactions,
        lookups.fetch_balances,
        lookups.fetch_journal,
        marts.rpt_customer_360,
        marts.rpt_product_performance,
        marts.rpt_interest_margin,
        marts.rpt_arrears_ageing,
        marts.rpt_credit_applications,
        marts.rpt_aml_summary,
        marts.rpt_complaints,
        marts.rpt_fiscal_activity,
        ledger.gl_post_transactions,
        ledger.gl_period_balances,
        ledger.gl_imbalances,
        ledger.gl_reversals,
        ledger.gl_hierarchy_rollup,
        ledger.gl_trial_balance,
        ledger.rpt_daily_pnl,
        ledger.pnl_late_restatement,
        payments.scheme_daily_flow,
        payments.scheme_settlement,
        payments.mandate_schedule,
        payments.failed_payments,
        payments.fx_convert_payments,
        payments.payment_ledger_reconciliation,
        regulatory.liquidity_haircut,
        regulatory.rpt_liquidity_coverage,
        regulatory.rpt_liquidity_outflows,
        regulatory.interbank_accrual,
        regulatory.interbank_maturity_ladder,
        regulatory.rpt_regulatory_capital,
        regulatory.rpt_customer_exposure,
        regulatory.regulatory_returns_extract,
        regulatory.filing_timeliness,
        monitoring.aml_large_amounts,
        monitoring.aml_structuring,
        monitoring.aml_rapid_movement,
        monitoring.aml_dormant_reactivation,
        monitoring.aml_monitoring_run,
        nightly_monitoring.monitor_batch,
        nightly_monitoring.aml_nightly_monitoring,
        monitoring.approx_amount_quantiles,
        monitoring.approx_active_customers,
        investigations.aml_alert_upsert,
        investigations.alerts_quarter_drivers,
        investigations.aml_case_alert_link,
        investigations.aml_suspicious_amounts,
        investigations.aml_transfer_networks,
        customers.review_schedule,
        customers.customer_residence_risk,
        customers.customer_risk_assessment,
        customers.sanctions_name_screening,
        customers.credit_score_bands,
        customers.high_risk_exposure,
        customers.complaint_and_alert_score,
        customers.consent_state,
        customers.segment_assign,
        customers.mask_pii,
        checks.dq_source_assertions,
        checks.dq_warehouse_assertions,
        checks.dq_referential_integrity,
        checks.dq_volume_bounds,
        checks.dq_warehouse_volumes,
        checks.dq_constraint_violations,
        checks.dq_value_lists,
        observed.dq_load_checks,
        profiling.table_summary,
        profiling.dq_stale_datasets,
        profiling.dq_column_profile,
        profiling.dq_duplicate_keys,
        profiling.zero_amount_breakdown,
        scenarios.scenario_suite_run,
        catalog.catalog_rule_tagging,
        catalog.catalog_owners,
        catalog.catalog_search,
        catalog.find_datasets,
        catalog.glossary_quality_search,
        lineage.lineage_edge_search,
        lineage.lineage_closure,
        lineage.lineage_trace,
        lineage.lineage_neighbourhood,
        lineage.lineage_gaps,
        lineage.lineage_diff,
        lineage.pii_propagation,
        lineage.report_sla_impact,
        lineage.stale_source_trace,
        lineage.column_impact,
        lineage.column_report_impact,
        ontology.ontology_labels,
        ontology.subclass_closure,
        ontology.concept_relations,
        ontology.concept_to_tables,
        ontology.mapping_filter_check,
        ontology.ontology_match,
        feeds.stage_ledger_stream,
        feeds.dedup_transaction_stream,
        feeds.enrich_transaction_stream,
        feeds.running_balance_stream,
        feeds.alert_window_stream,
        feeds.interaction_session_stream,
        stateful.first_seen_transaction_stream,
        stateful.keyed_balance_stream,
        stateful.day_close_stream,
        stateful.closed_alert_window_stream,
        stateful.closed_session_stream,
        stateful.stream_state_size,
        scorecards.credit_decision_model,
        scorecards.credit_score_model,
        scorecards.alert_triage_model,
        behaviour.customer_segmentation_model,
        behaviour.unusual_activity_model,
    )
}

# Maps each validation job to the (column, value) pair that marks a result row as failed.
FAILURE_CONDITIONS = {
    "dq_source_assertions": ("status", "FAIL"),
    "dq_warehouse_assertions": ("status", "FAIL"),
    "dq_referential_integrity": ("passed", False),
    "dq_volume_bounds": ("passed", False),
    "dq_warehouse_volumes": ("passed", False),
    "dq_value_lists": ("passed", False),
    "dq_load_checks": ("passed", False),
    "mapping_filter_check": ("passed", False),
    "scenario_suite_run": ("status", "FAIL"),
}

PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

COMMON_HELP = {
    "source": "folder of the source extracts",
    "target": "folder of the warehouse; where it is optional, a fresh scratch folder is the default",
    "landing": "folder in which the files arrive",
}


def get_argparse_kwargs(type_hint: object) -> dict | None:
    """Return the ``add_argument`` kwargs for a type hint, or None if the CLI does not support the type."""
    origin = get_origin(type_hint)
    type_args = get_args(type_hint)
    if origin is UnionType:
        return get_argparse_kwargs(type_args[0])
    if type_hint is bool:
        return {"action": "store_true"}
    if type_hint in PARSERS:
        return {"type": PARSERS[type_hint]}
    if origin is abc.Sequence and (element_kwargs := get_argparse_kwargs(type_args[0])):
        return {**element_kwargs, "nargs": "+"}
    if origin is abc.Mapping and (element_kwargs := get_argparse_kwargs(type_args[1])):

        def parse_key_value(text: str) -> tuple:
            key, value = text.split("=", 1)
            return key, element_kwargs["type"](value)

        return {"type": parse_key_value, "nargs": "+", "metavar": "NAME=VALUE"}
    return None


def add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each supported function parameter, expanding dataclasses into one option per field."""
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            add_options(parser, parameter.annotation)
        elif argparse_kwargs := get_argparse_kwargs(parameter.annotation):
            default = parameter.default
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=default is parameter.empty,
                default=argparse.SUPPRESS,
                help=(
                    f"default: {default}"
                    if type(default) in PARSERS
                    else COMMON_HELP.get(name)
                ),
                **argparse_kwargs,
            )


def build_call_kwargs(function: Callable, options: dict) -> dict:
    """Build the function's keyword arguments from the parsed command-line options."""
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            kwargs[name] = parameter.annotation(
                **build_call_kwargs(parameter.annotation, options)
            )
        elif name in options:
            kwargs[name] = (
                dict(options[name])
                if get_origin(parameter.annotation) is abc.Mapping
                else options[name]
            )
    return kwargs


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        add_options(job_parser, job)
        job_parser.add_argument(
            "--output", help="write the whole result as Parquet into this new folder"
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )

    sql_parser = subparsers.add_parser(
        "sql", help="Run read-only SQL statements and print one JSON answer for each."
    )
    sql_parser.add_argument(
        "statements", nargs="*", help="with none, the available tables are listed"
    )
    sql_parser.add_argument("--source", required=True, help=COMMON_HELP["source"])
    sql_parser.add_argument(
        "--target", help="folder of a warehouse whose tables may be read too"
    )
    sql_parser.add_argument(
        "--row-limit",
        type=int,
        default=questions.ROW_LIMIT,
        help="default: %(default)s",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job and return the exit code: 1 if a check, SQL statement or load step failed, otherwise 0."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tallyhouse {options.job}").config(
        map=SESSION_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()

    if options.job == "sql":
        if not options.statements:
            table_paths = (
                questions.resolve_table_paths(spark, options.target)
                if options.target
                else {}
            )
            print(
                *sorted({*schemas.FEED_SCHEMAS, *checks.SOURCE_TABLES, *table_paths}),
                sep="\n",
            )
        results = questions.run_statements(
            spark, options.source, options.statements, options.target, options.row_limit
        )
        for query_result in results:
            print(json.dumps(vars(query_result), default=str))
        return int(any(query_result.outcome != "ok" for query_result in results))

    job = jobs[options.job]
    try:
        result_df = job(spark, **build_call_kwargs(job, vars(options)))
    except nightly.StepFailed as exc:
        log.error("%s (%s)", exc, exc.__cause__)
        return 1
    if options.output:
        result_df.write.parquet(options.output)
        result_df = spark.read.parquet(options.output)
    result_df.show(options.show, truncate=False)
    if options.job in FAILURE_CONDITIONS:
        column, failure_value = FAILURE_CONDITIONS[options.job]
        return int(not result_df.where(col(column) == failure_value).isEmpty())
    return 0
