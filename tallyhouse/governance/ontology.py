"""The business ontology: concepts, their relationships, and their mappings to physical datasets.

The ontology is a table of subject-predicate-object triples, so each query is a few filters and equi-joins.
"""

from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    inline_outer,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from tallyhouse.governance.patterns import (
    TRIPLE_COLUMNS,
    PatternGroup,
    TriplePattern,
    match_graph_pattern,
)
from tallyhouse.operators.graph import find_reachable_nodes
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.sources import schemas
from tallyhouse.storage import new_scratch_path

# SQL keywords in a row filter, matched case-insensitively, that are never treated as column names.
FILTER_KEYWORDS = (
    "AND OR NOT IN IS NULL LIKE BETWEEN TRUE FALSE SELECT FROM WHERE".split()
)


class OntologyQuery(NamedTuple):
    """The arguments of ``ontology_match``."""

    where: Sequence[TriplePattern]
    optional: Sequence[PatternGroup] = ()


class QueryResult(NamedTuple):
    """The result of a query, or its error message if it failed."""

    variables: Sequence[str] = ()
    rows: DataFrame | None = None
    row_count: int | None = None
    error: str | None = None


def ontology_labels(spark: SparkSession, source: str) -> DataFrame:
    """List every labelled concept with its comment, if any, and a row number for pagination."""
    triples = spark.read.schema(schemas.TRIPLES_SCHEMA).parquet(
        f"{source}/ontology_triples.parquet"
    )
    triples = triples.select(TRIPLE_COLUMNS).distinct()

    labels = (
        triples.where(col("pred") == "rdfs:label").drop("pred").toDF("concept", "label")
    )
    comments = (
        triples.where(col("pred") == "rdfs:comment")
        .drop("pred")
        .toDF("concept", "comment")
    )
    concepts = labels.join(comments, "concept", "left")
    return add_row_numbers(concepts, concepts.columns, "position").select(
        *concepts.columns, "position"
    )


def subclass_closure(spark: SparkSession, source: str) -> DataFrame:
    """Compute the transitive closure of the class hierarchy, with the shortest distance to each superclass."""
    triples = spark.read.schema(schemas.TRIPLES_SCHEMA).parquet(
        f"{source}/ontology_triples.parquet"
    )
    parent_edges = triples.where(col("pred") == "rdfs:subClassOf").select("subj", "obj")
    return (
        find_reachable_nodes(parent_edges, parent_edges.select("subj"))
        .where(col("depth") > 0)
        .toDF("subclass", "superclass", "depth")
    )


def concept_relations(spark: SparkSession, source: str) -> DataFrame:
    """List each concept's direct and inherited relations, each with its nearest declaring class."""
    triples = spark.read.schema(schemas.TRIPLES_SCHEMA).parquet(
        f"{source}/ontology_triples.parquet"
    )
    triples = triples.select(TRIPLE_COLUMNS).distinct()

    pred = col("pred")
    object_properties = triples.where(
        (pred == "rdf:type") & (col("obj") == "owl:ObjectProperty")
    )
    ranges = (
        triples.where(pred == "rdfs:range")
        .drop("pred")
        .toDF("property", "related_concept")
    )
    domains = (
        triples.where(pred == "rdfs:domain")
        .join(object_properties, "subj", "left_semi")
        .select(col("subj").alias("property"), col("obj").alias("declared_on"))
    )
    child_edges = triples.where(pred == "rdfs:subClassOf").select("obj", "subj")
    return (
        find_reachable_nodes(child_edges, domains.select("declared_on"))
        .toDF("declared_on", "concept", "depth")
        .join(domains, "declared_on")
        .groupBy("concept", "property")
        .agg(F.min(struct("depth", "declared_on")).alias("nearest"))
        .join(ranges, "property")
        .select(
            "concept",
            "property",
            "related_concept",
            "nearest.declared_on",
            "nearest.depth",
        )
    )


def concept_to_tables(spark: SparkSession, source: str) -> DataFrame:
    """Map concepts to their physical datasets and columns, and flag any that are missing from the catalogue."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    triples = spark.read.schema(schemas.TRIPLES_SCHEMA).parquet(
        f"{source}/ontology_triples.parquet"
    )
    triples = triples.select(TRIPLE_COLUMNS).distinct()

    pred, obj = col("pred"), col("obj")
    mappings = (
        triples.where(pred == "map:physicalMapping")
        .drop("pred")
        .toDF("concept", "mapping")
    )
    datasets = (
        triples.where(pred == "map:dataset").drop("pred").toDF("mapping", "dataset")
    )
    column_nodes = (
        triples.where(pred == "map:columnMapping").drop("pred").toDF("mapping", "node")
    )
    columns = triples.where(pred == "map:column").drop("pred").toDF("node", "column")

    columns_by_mapping = (
        column_nodes.join(columns, "node")
        .groupBy("mapping")
        .agg(collect_set("column").alias("mapped"))
    )
    settings = (
        triples.where(pred.isin("map:isPrimary", "map:filter"))
        .groupBy(col("subj").alias("mapping"))
        .agg(
            bool_or((pred == "map:isPrimary") & (obj == "true")).alias("is_primary"),
            F.min(when(pred == "map:filter", obj)).alias("row_filter"),
        )
    )
    catalog_columns = (
        catalog.where(col("entry_type") == "dataset")
        .select(
            col("name").alias("dataset"),
            explode_outer("dataset_columns.name").alias("column"),
        )
        .groupBy("dataset")
        .agg(collect_set("column").alias("catalogued"))
    )

    # The catalogue is already partitioned by dataset. Rebalance, as Spark only splits skewed keys after a shuffle.
    mapped_columns = sort_array(coalesce("mapped", array()))
    return (
        datasets.join(settings, "mapping", "left")
        .join(columns_by_mapping, "mapping", "left")
        .join(catalog_columns.hint("rebalance"), "dataset", "left")
        .join(mappings, "mapping")
        .select(
            "concept",
            "mapping",
            "dataset",
            coalesce("is_primary", lit(False)).alias("is_primary"),
            "row_filter",
            mapped_columns.alias("mapped_columns"),
            col("catalogued").isNotNull().alias("dataset_known"),
            array_except(mapped_columns, coalesce("catalogued", array())).alias(
                "missing_columns"
            ),
        )
    )


def extract_filter_references(filters: DataFrame) -> DataFrame:
    """Explode each ``row_filter`` into one row per ``column`` reference, with its expected dataset in ``holder``.

    A filter with no column references yields one row with both set to null. Single-quoted literals, keywords, numbers,
    function names and the identifier after FROM are ignored. Columns after a SELECT resolve to the dataset named
    after FROM; all others resolve to the row's own ``dataset``.
    """
    tokens = col("tokens")
    words = col("words")
    keywords = col("keywords")
    select_pos, from_pos = (
        array_position(keywords, keyword).cast("int") for keyword in ("SELECT", "FROM")
    )

    def resolve_reference(word: Column, index: Column) -> Column:
        is_identifier = (
            word.rlike(r"\A[A-Za-z_]")
            & ~tokens[index].endswith("(")
            & ~keywords[index].isin(*FILTER_KEYWORDS)
        )
        subquery_dataset = when(
            select_pos.between(1, index) & (from_pos > 0), get(words, from_pos)
        )
        column_ref = struct(
            word.alias("column"), coalesce(subquery_dataset, "dataset").alias("holder")
        )
        return when(
            is_identifier & ~get(keywords, index - 1).eqNullSafe("FROM"), column_ref
        )

    without_literals = regexp_replace("row_filter", "'[^']*'?", " ")
    return (
        filters.withColumn(
            "tokens", regexp_extract_all(without_literals, lit(r"[A-Za-z0-9_.]+\(?"), 0)
        )
        .withColumn("words", transform(tokens, lambda token: rtrim(token, lit("("))))
        .withColumn("keywords", transform(words, lambda word: upper(word)))
        .select(
            *filters.columns,
            inline_outer(array_compact(transform(words, resolve_reference))),
        )
    )


def mapping_filter_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate the mappings' row filters against the catalogue, and flag those that reference unknown columns."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    triples = spark.read.schema(schemas.TRIPLES_SCHEMA).parquet(
        f"{source}/ontology_triples.parquet"
    )

    filters = match_graph_pattern(
        triples, ["?mapping map:dataset ?dataset", "?mapping map:filter ?row_filter"]
    )
    catalog_columns = (
        catalog.where(col("entry_type") == "dataset")
        .select(
            col("name").alias("holder"), explode("dataset_columns.name").alias("column")
        )
        .distinct()
        .withColumn("is_known", lit(True))
    )
    # The catalogue is already partitioned by column. Rebalance, as Spark only splits skewed keys after a shuffle.
    return (
        extract_filter_references(filters)
        .join(catalog_columns.hint("rebalance"), ["holder", "column"], "left")
        .groupBy(filters.columns)
        .agg(
            sort_array(collect_set("column")).alias("filter_columns"),
            sort_array(
                collect_set(when(col("is_known").isNull(), col("column")))
            ).alias("unknown_columns"),
        )
        .withColumn("passed", size("unknown_columns") == 0)
    )


def ontology_match(
    spark: SparkSession,
    source: str,
    where: Sequence[TriplePattern],
    optional: Sequence[PatternGroup] = (),
) -> DataFrame:
    """Run an ad-hoc query expressed as triple patterns, such as '?concept rdfs:label ?label'.

    A term that starts with ? is a variable and becomes a column. Each ``optional`` entry is a group of patterns: a
    list, or a ' . '-separated string. Groups are applied in order; each extends a solution with every match of the
    whole group, or leaves its variables null if there is none. From Python a pattern may also be a tuple of three terms.
    """
    triples = spark.read.schema(schemas.TRIPLES_SCHEMA).parquet(
        f"{source}/ontology_triples.parquet"
    )
    return match_graph_pattern(triples, where, optional)


def run_ontology_queries(
    spark: SparkSession, source: str, queries: Sequence[OntologyQuery]
) -> list[QueryResult]:
    """Run each query and materialize its result to a separate table. A failed query does not affect the others."""
    results = []
    for query in queries:
        scratch_path = new_scratch_path(spark)
        try:
            ontology_match(spark, source, *query).write.parquet(scratch_path)
        except (ValueError, PySparkException, Py4JJavaError) as error:
            results.append(QueryResult(error=str(error)))
        else:
            result_df = spark.read.parquet(scratch_path)
            results.append(QueryResult(result_df.columns, result_df, result_df.count()))
    return results
