"""File-based ingestion of CSV transaction extracts and nested JSON catalogue documents."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    pmod,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.sources import schemas
from tallyhouse.storage import new_scratch_path

log = logging.getLogger(__name__)

# Lines end with LF and quotes are escaped by doubling. An empty field is null and a quoted empty field is an
# empty string, so all values round-trip. Multiline CSV files are not splittable across tasks, so producers
# should keep extract files small.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 50_000,
}

REQUIRED_COLUMNS = (
    "txn_id",
    "account_id",
    "txn_date",
    "txn_timestamp",
    "value_date",
    "amount",
    "currency",
    "txn_type",
    "status",
    "ingested_at",
)
MAX_DESCRIPTION_LENGTH = 500

DOCUMENT_SCHEMA = """
    datasets array<struct<
        name: string, description: string, domain: string, tags: array<string>, last_modified: timestamp_ntz,
        dataset_columns: array<struct<name: string, tags: array<string>>>>>,
    _corrupt_record string"""
DATASETS_PER_DOCUMENT = 1_000


def load_transaction_files(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Append the valid rows of CSV extracts to ``transactions_loaded`` and the rest to ``transactions_quarantine``.

    Rows that a table already holds are skipped, so files can be offered again. A header that does not name the
    declared columns fails the load, since no value could be trusted. The result shows where every row stored so
    far went, and which rules it broke.
    """
    target = target or new_scratch_path(spark)
    parsed = (
        spark.read.schema(f"{schemas.TRANSACTIONS_SCHEMA}, unparsed_line string")
        .options(
            **CSV_DIALECT,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord="unparsed_line",
        )
        # Spark also reads any string equal to nullValue as null, so use a sentinel that no file contains.
        .option("nullValue", uuid4().hex)
        .csv(landing)
    )

    violations = {
        "unparsable": col("unparsed_line").isNotNull(),
        **{f"missing_{column}": col(column).isNull() for column in REQUIRED_COLUMNS},
        "txn_type": ~col("txn_type").isin(*schemas.TRANSACTION_TYPES),
        "channel": ~col("channel").isin(*schemas.TRANSACTION_CHANNELS),
        "status": ~col("status").isin(*schemas.TRANSACTION_STATUSES),
        "description": length("description") > MAX_DESCRIPTION_LENGTH,
    }
    failed_rules = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in violations.items()))
    )
    # Both tables are populated from these rows, and materializing them is cheaper than parsing the files twice.
    scratch_path = new_scratch_path(spark)
    parsed.distinct().withColumn("failed_rules", failed_rules).write.parquet(
        scratch_path
    )
    validated = spark.read.parquet(scratch_path)

    # Valid rows are keyed by id. Invalid rows may have no id, so they are keyed by a content hash.
    valid = validated.where(size("failed_rules") == 0).drop(
        "unparsed_line", "failed_rules"
    )
    row_json = to_json(struct(*parsed.columns))
    invalid = validated.where(size("failed_rules") > 0).select(
        sha2(row_json, 256).alias("row_hash"), "*"
    )
    for table, df in (
        (f"{target}/transactions_loaded", valid),
        (f"{target}/transactions_quarantine", invalid),
    ):
        df.limit(0).write.mode("ignore").parquet(table)
        existing = spark.read.schema(df.schema).parquet(table)
        df.join(existing, df.columns[0], "left_anti").write.mode("append").parquet(
            table
        )

    loaded = spark.read.parquet(f"{target}/transactions_loaded").withColumn(
        "failed_rules", array()
    )
    quarantined = spark.read.parquet(f"{target}/transactions_quarantine").select(
        *loaded.columns
    )
    return (
        loaded.withColumn("destination", lit("loaded"))
        .unionByName(quarantined.withColumn("destination", lit("quarantine")))
        .select(
            "txn_id",
            "destination",
            "failed_rules",
            "account_id",
            "txn_timestamp",
            "amount",
            "description",
        )
    )


def export_catalog_documents(
    catalog: DataFrame, output_path: str, per_document: int = DATASETS_PER_DOCUMENT
) -> None:
    """Export the catalogue's datasets to a new directory in its exchange format, about ``per_document`` per file.

    Each file is a single multiline JSON document with the entries in a "datasets" array.
    """
    datasets = catalog.where(col("entry_type") == "dataset")
    fields = struct(
        "name", "description", "domain", "tags", "last_modified", "dataset_columns"
    )
    entry_json = to_json(fields, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    document = concat(
        lit('{"datasets": [\n'),
        array_join(collect_list(entry_json), ",\n"),
        lit("\n]}"),
    )
    document_bucket = pmod(
        xxhash64("entry_id"), lit(datasets.count() // per_document + 1)
    )
    documents = (
        datasets.groupBy(document_bucket)
        .agg(document.alias("document"))
        .select("document")
    )
    documents.write.option("maxRecordsPerFile", 1).text(output_path)


def load_catalog_documents(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Flatten a directory of catalogue documents into ``catalog_columns``, one row per dataset and column.

    A dataset without columns produces one row, at position 0. A document with any malformed content is skipped
    entirely and listed in ``catalog_unreadable``.
    """
    target = target or new_scratch_path(spark)
    documents = (
        spark.read.schema(DOCUMENT_SCHEMA)
        .json(landing, multiLine=True)
        .select(
            col("_metadata.file_path").alias("file"),
            when(col("_corrupt_record").isNull(), col("datasets")).alias("datasets"),
        )
    )
    # Spark only detects corruption in the fields it parses, so materialize all fields before any are pruned.
    documents.write.mode("overwrite").parquet(f"{target}/catalog_documents")
    documents = spark.read.parquet(f"{target}/catalog_documents")

    unreadable = documents.where(col("datasets").isNull()).select("file")
    unreadable.write.mode("overwrite").parquet(f"{target}/catalog_unreadable")
    if unreadable_count := unreadable.count():
        log.warning(
            "skipped %d unreadable catalogue document(s) in %s",
            unreadable_count,
            landing,
        )

    catalog_columns = (
        documents.select(inline("datasets"))
        .select("*", posexplode_outer("dataset_columns").alias("index", "column"))
        .select(
            col("name").alias("dataset"),
            coalesce(col("index") + 1, lit(0)).alias("position"),
            substring_index("name", ".", 1).alias("schema_name"),
            "domain",
            "last_modified",
            sort_array(array_distinct(array_compact(coalesce("tags", array())))).alias(
                "dataset_tags"
            ),
            col("column.name").alias("column_name"),
            sort_array(
                array_distinct(array_compact(coalesce("column.tags", array())))
            ).alias("column_tags"),
        )
    )
    catalog_columns.write.mode("overwrite").parquet(f"{target}/catalog_columns")
    return spark.read.parquet(f"{target}/catalog_columns")
