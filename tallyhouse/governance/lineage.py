"""Dataset lineage: dependency tracing, missing or inconsistent lineage, and downstream impact analysis.

The catalogue's flow entries list edges from an upstream to a downstream dataset. Endpoints need not be
catalogued, edges with a null endpoint are not traversed, and the graph may contain cycles.
Spark estimates the catalogue's size from its compressed files, before arrays are exploded, and would broadcast all
the edges or columns. Joins with traversal results therefore use a sort-merge join hint.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    when,
)

from tallyhouse.defaults import RUN_TIME
from tallyhouse.operators.graph import find_reachable_nodes
from tallyhouse.sources import schemas

WAREHOUSE_PREFIX = "warehouse_"
REPORT_PREFIX = "warehouse_reporting."

PERSONAL_DATA_TAG = "PII"
REGULATORY_TAG = "Regulatory"

EDGE_COLUMNS = ["upstream", "downstream"]


def lineage_edge_search(
    spark: SparkSession, source: str, term: str = "risk"
) -> DataFrame:
    """Find the lineage edges and lineage gap notes that contain a search term, ignoring case."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )

    term = term.lower()
    edges = (
        catalog.where(col("entry_type") == "flow")
        .select("name", posexplode("edges").alias("index", "edge"))
        .select(
            lit("edge").alias("kind"),
            "name",
            (col("index") + 1).alias("position"),
            "edge.*",
        )
        .where(lower("upstream").contains(term) | lower("downstream").contains(term))
        .drop("sla")
    )
    gaps = (
        catalog.where(col("entry_type") == "gap")
        .where(lower("name").contains(term) | lower("description").contains(term))
        .select(
            lit("gap").alias("kind"),
            "name",
            lit(0).alias("position"),
            col("description").alias("note"),
        )
    )
    return edges.unionByName(gaps, allowMissingColumns=True).withColumnRenamed(
        "name", "entry_name"
    )


def lineage_closure(spark: SparkSession, source: str) -> DataFrame:
    """Compute the transitive closure of the lineage graph, for impact analysis and tracing reports to their sources."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    edges = (
        catalog.where(col("entry_type") == "flow")
        .select(inline("edges"))
        .select(EDGE_COLUMNS)
        .dropna()
    )
    return (
        find_reachable_nodes(edges, edges.select("upstream"))
        .toDF(*EDGE_COLUMNS, "depth")
        .where(col("depth") > 0)
        .withColumn("is_report", col("downstream").startswith(REPORT_PREFIX))
    )


def filter_edges_to_reports(edges: DataFrame) -> DataFrame:
    """Return the edges on a path to any report, using one reverse traversal from all reports in linear space."""
    reports = edges.select("downstream").where(
        col("downstream").startswith(REPORT_PREFIX)
    )
    report_ancestors = find_reachable_nodes(
        edges.select("downstream", "upstream"), reports, nearest_only=True
    )
    join_condition = col("downstream") == col("node")
    return edges.select(EDGE_COLUMNS).join(
        report_ancestors.hint("rebalance").hint("merge"), join_condition, "left_semi"
    )


def lineage_trace(
    spark: SparkSession,
    source: str,
    dataset: str,
    direction: str = "forward",
    towards: str | None = None,
) -> DataFrame:
    """List every edge downstream (forward) or upstream (backward) of a dataset, with its depth and transformations.

    ``towards`` keeps only the edges on a path to that target dataset. An unknown dataset name returns no rows.
    """
    if direction not in ("forward", "backward"):
        raise ValueError(
            f"the direction must be forward or backward, not {direction!r}"
        )
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    edges = catalog.where(col("entry_type") == "flow").select(inline("edges"))
    edges = edges.where(col("upstream") != col("downstream"))

    src_col, dst_col = (
        EDGE_COLUMNS if direction == "forward" else reversed(EDGE_COLUMNS)
    )
    reachable = find_reachable_nodes(
        edges.select(src_col, dst_col),
        spark.range(1).select(lit(dataset)),
        nearest_only=True,
    )
    traced_edges = edges.join(
        reachable.select(col("node").alias(src_col), "depth")
        .hint("rebalance")
        .hint("merge"),
        src_col,
    )
    if towards is not None:
        reversed_edges = (traced_edges if direction == "forward" else edges).select(
            "downstream", "upstream"
        )
        target_ancestors = find_reachable_nodes(
            reversed_edges, spark.range(1).select(lit(towards)), nearest_only=True
        )
        join_condition = col("downstream") == col("node")
        traced_edges = traced_edges.join(
            target_ancestors.hint("rebalance").hint("merge"),
            join_condition,
            "left_semi",
        )
    return traced_edges.groupBy(EDGE_COLUMNS).agg(
        (F.min("depth") + 1).alias("depth"),
        sort_array(collect_set("transformation")).alias("transformations"),
    )


def lineage_neighbourhood(
    spark: SparkSession, source: str, datasets: Sequence[str]
) -> DataFrame:
    """List all datasets upstream and downstream of ``datasets``, with the nearest starting dataset and its distance."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    edges = catalog.where(col("entry_type") == "flow").select(inline("edges"))

    origins = spark.range(1).select(explode(lit(list(datasets))))
    downstream = find_reachable_nodes(
        edges.select("upstream", "downstream"), origins, nearest_only=True
    )
    upstream = find_reachable_nodes(
        edges.select("downstream", "upstream"), origins, nearest_only=True
    )
    return (
        downstream.withColumn("direction", lit("downstream"))
        .union(upstream.withColumn("direction", lit("upstream")))
        .where(col("depth") > 0)
        .select(
            "direction",
            col("node").alias("dataset"),
            "depth",
            col("origin").alias("nearest"),
        )
    )


def lineage_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the warehouse datasets with no upstream lineage, and whether the catalogue documents the gap."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    edges = (
        catalog.where(col("entry_type") == "flow")
        .select(inline("edges"))
        .select(EDGE_COLUMNS)
    )

    # Union edge endpoints, dataset entries and gap notes so that one aggregation covers every reference to a name.
    role = col("role")
    return (
        edges.where(col("upstream") != col("downstream"))
        .distinct()
        .unpivot([], EDGE_COLUMNS, "role", "dataset")
        .union(
            catalog.where(col("entry_type").isin("dataset", "gap")).select(
                "entry_type", "name"
            )
        )
        .where(col("dataset").startswith(WAREHOUSE_PREFIX))
        .groupBy("dataset")
        .agg(
            bool_or(role == "dataset").alias("is_catalogued"),
            bool_or(role == "downstream").alias("is_fed"),
            bool_or(role == "gap").alias("has_gap_note"),
            count_if(role == "upstream").alias("direct_consumers"),
        )
        .where(col("is_catalogued") & ~col("is_fed"))
        .withColumn("is_report", col("dataset").startswith(REPORT_PREFIX))
        .select("dataset", "is_report", "has_gap_note", "direct_consumers")
    )


def lineage_diff(spark: SparkSession, source: str) -> DataFrame:
    """Find the lineage edges present in either the catalogue or the ontology, but not both."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    triples = spark.read.schema(schemas.TRIPLES_SCHEMA).parquet(
        f"{source}/ontology_triples.parquet"
    )

    catalog_edges = (
        catalog.where(col("entry_type") == "flow")
        .select(inline("edges"))
        .select(EDGE_COLUMNS)
        .dropna()
    )
    ontology_edges = triples.where(col("pred") == "lin:transformedTo").select(
        regexp_replace("subj", r"\Aurn:dataset:", "").alias("upstream"),
        regexp_replace("obj", r"\Aurn:dataset:", "").alias("downstream"),
    )
    return (
        catalog_edges.withColumn("in_catalog", lit(True))
        .unionByName(ontology_edges.withColumn("in_catalog", lit(False)))
        .groupBy(EDGE_COLUMNS)
        .agg(
            when(bool_and("in_catalog"), "catalog")
            .when(~bool_or("in_catalog"), "ontology")
            .alias("only_in")
        )
        .where(col("only_in").isNotNull())
    )


def pii_propagation(
    spark: SparkSession, source: str, tag: str = PERSONAL_DATA_TAG
) -> DataFrame:
    """Find the datasets that contain PII and all datasets downstream of them, each with its nearest PII source.

    A dataset is a PII source if the tag is set on the dataset itself or on any of its columns.
    """
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    edges = (
        catalog.where(col("entry_type") == "flow")
        .select(inline("edges"))
        .select(EDGE_COLUMNS)
    )

    tagged_columns = F.filter(
        "dataset_columns", lambda column: array_contains(column["tags"], tag)
    )
    pii_datasets = (
        catalog.where(col("entry_type") == "dataset")
        .where(array_contains("tags", tag) | (array_size(tagged_columns) > 0))
        .withColumn("column", explode_outer(tagged_columns["name"]))
        .groupBy(col("name").alias("node"))
        .agg(
            bool_or(array_contains("tags", tag)).alias("is_tagged"),
            collect_set("column").alias("columns"),
        )
    )
    return (
        find_reachable_nodes(edges, pii_datasets.select("node"), nearest_only=True)
        .join(pii_datasets, "node", "left")
        .select(
            col("node").alias("dataset"),
            "depth",
            col("origin").alias("nearest_holder"),
            coalesce("is_tagged", lit(False)).alias("is_tagged"),
            sort_array(coalesce("columns", array())).alias("pii_columns"),
        )
    )


def report_sla_impact(
    spark: SparkSession, source: str, offline_prefix: str = "risk."
) -> DataFrame:
    """List the reports that depend on an offline system, with the affected schedules and earliest SLA."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    edges = (
        catalog.where(col("entry_type") == "flow")
        .select(inline("edges"))
        .dropna(subset=EDGE_COLUMNS)
    )

    offline_sources = edges.select("upstream").where(
        col("upstream").startswith(offline_prefix)
    )
    affected_reports = (
        find_reachable_nodes(filter_edges_to_reports(edges), offline_sources)
        .where((col("depth") > 0) & col("node").startswith(REPORT_PREFIX))
        .groupBy(col("node").alias("report"))
        .agg(count("*").alias("source_count"), F.min("depth").alias("min_depth"))
    )
    slas = (
        edges.where(col("downstream").startswith(REPORT_PREFIX))
        .groupBy(col("downstream").alias("report"))
        .agg(
            sort_array(collect_set("schedule")).alias("schedules"),
            F.min("sla").alias("earliest_sla"),
        )
    )
    regulatory_flags = (
        catalog.where(
            (col("entry_type") == "dataset") & col("name").startswith(REPORT_PREFIX)
        )
        .groupBy(col("name").alias("report"))
        .agg(bool_or(array_contains("tags", REGULATORY_TAG)).alias("is_regulatory"))
    )
    return (
        affected_reports.join(slas, "report")
        .join(regulatory_flags, "report", "left")
        .fillna({"is_regulatory": False})
    )


def stale_source_trace(
    spark: SparkSession,
    source: str,
    run_time: datetime = RUN_TIME,
    max_age_days: int = 7,
) -> DataFrame:
    """Trace each report back to the upstream datasets that are stale or fail a quality check."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    edges = (
        catalog.where(col("entry_type") == "flow")
        .select(inline("edges"))
        .select(EDGE_COLUMNS)
    )

    failure_counts = (
        catalog.where((col("entry_type") == "assertion") & (col("status") == "FAIL"))
        .groupBy(col("dataset").alias("source"))
        .agg(count("*").alias("failing_assertions"))
    )
    freshness_cutoff = lit((run_time - timedelta(days=max_age_days)).isoformat()).cast(
        "timestamp_ntz"
    )
    unhealthy_sources = (
        catalog.where(col("entry_type") == "dataset")
        .groupBy(col("name").alias("source"))
        .agg(max_by("last_modified", "entry_id").alias("last_modified"))
        .withColumn("is_stale", col("last_modified") < freshness_cutoff)
        .join(failure_counts, "source", "left")
        .fillna({"is_stale": False, "failing_assertions": 0})
        .where(col("is_stale") | (col("failing_assertions") > 0))
    )
    # The unhealthy sources are already partitioned by name. Rebalance, as Spark only splits skewed keys after a shuffle.
    return (
        find_reachable_nodes(
            filter_edges_to_reports(edges), unhealthy_sources.select("source")
        )
        .toDF("source", "report", "depth")
        .where((col("depth") > 0) & col("report").startswith(REPORT_PREFIX))
        .join(unhealthy_sources.hint("rebalance"), "source")
        .select(
            "report",
            "source",
            "depth",
            "last_modified",
            "is_stale",
            "failing_assertions",
        )
    )


def column_impact(
    spark: SparkSession, source: str, column: str = "sort_code"
) -> DataFrame:
    """Show the impact of dropping a column: the datasets containing it, their direct consumers and mapped concepts."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    triples = spark.read.schema(schemas.TRIPLES_SCHEMA).parquet(
        f"{source}/ontology_triples.parquet"
    )
    edges = (
        catalog.where(col("entry_type") == "flow")
        .select(inline("edges"))
        .select(EDGE_COLUMNS)
    )

    datasets_with_column = (
        catalog.where(
            (col("entry_type") == "dataset")
            & array_contains("dataset_columns.name", column)
        )
        .select(col("name").alias("dataset"))
        .distinct()
    )
    consumers = (
        edges.where(col("upstream") != col("downstream"))
        .distinct()
        .join(datasets_with_column.toDF("upstream").hint("rebalance"), "upstream")
        .join(
            datasets_with_column.toDF("holder").hint("rebalance"),
            col("downstream") == col("holder"),
            "left",
        )
        .groupBy(col("upstream").alias("dataset"))
        .agg(
            collect_list("downstream").alias("consumers"),
            count("holder").alias("consumers_with_column"),
        )
    )

    pred = col("pred")
    unique_triples = triples.select("pred", "subj", "obj").distinct()
    column_nodes = unique_triples.where(
        (pred == "map:column") & (col("obj") == column)
    ).select(col("subj").alias("node"))
    concepts = (
        column_nodes.join(
            unique_triples.where(pred == "map:columnMapping")
            .drop("pred")
            .toDF("mapping", "node"),
            "node",
        )
        .select("mapping")
        .distinct()
        .join(
            unique_triples.where(pred == "map:dataset")
            .drop("pred")
            .toDF("mapping", "dataset"),
            "mapping",
        )
        .join(
            unique_triples.where(pred == "map:physicalMapping")
            .drop("pred")
            .toDF("concept", "mapping"),
            "mapping",
        )
        .groupBy("dataset")
        .agg(collect_set("concept").alias("concepts"))
    )
    return (
        datasets_with_column.join(consumers, "dataset", "left")
        .join(concepts, "dataset", "left")
        .fillna({"consumers_with_column": 0})
        .withColumns(
            {
                name: sort_array(coalesce(name, array()))
                for name in ("consumers", "concepts")
            }
        )
    )


def column_report_impact(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Find every report that could be affected by dropping the given catalogued columns (all columns by default).

    Lineage is recorded at dataset level, so a column is assumed to affect everything downstream of the datasets that
    contain it. The graph is traversed once for all columns, and only along edges that lead to a report.
    """
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    edges = (
        catalog.where(col("entry_type") == "flow")
        .select(inline("edges"))
        .select(EDGE_COLUMNS)
    )

    column = col("column_name")
    dataset_columns = (
        catalog.where(col("entry_type") == "dataset")
        .select(
            col("name").alias("holder"),
            explode("dataset_columns.name").alias("column_name"),
        )
        .where(column.isNotNull() if columns is None else column.isin(*columns))
        .distinct()
    )
    return (
        find_reachable_nodes(
            filter_edges_to_reports(edges), dataset_columns.select("holder")
        )
        .toDF("holder", "report", "depth")
        .where(col("report").startswith(REPORT_PREFIX))
        .join(dataset_columns.hint("merge"), "holder")
        .groupBy(column, "report")
        .agg(
            count("*").alias("holder_count"),
            F.min("depth").alias("min_depth"),
            F.min(struct("depth", "holder"))["holder"].alias("nearest_holder"),
            sort_array(collect_set(substring_index("holder", ".", 1))).alias("systems"),
        )
    )
