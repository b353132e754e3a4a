"""Audit and ingest CSV input from a ``csv_lines`` table or a directory of files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.csv_text import is_valid_record
from shelflift.functions.money import coalesce_zero
from shelflift.operators.constraints import union_all
from shelflift.operators.csv_records import parse_records
from shelflift.operators.merging import get_earliest_records
from shelflift.operators.screening import max_length_rules, validate_rows
from shelflift.operators.star import keyed_dimension
from shelflift.plans.warehouse.full_load import require_unused_keys
from shelflift.schemas import (
    CSV_FEEDS,
    CUSTOMERS,
    DIM_PRODUCT,
    PRODUCTS,
    PURCHASES,
    TableSpec,
)
from shelflift.session import run_concurrently
from shelflift.sources.csv_lines import read_data_lines, read_source_lines
from shelflift.sources.sales import Source
from shelflift.sources.scratch import freeing_stages, materialize
from shelflift.sources.store import Store, get_quarantine_name

# Columns needed to trace a quarantined line to its source and fix it.
_LINEAGE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")


def csv_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each input file's header and count its malformed and duplicate lines.

    A line is malformed unless it is one correctly quoted record with the expected field count.
    It is a duplicate if its text matches an earlier data line in any file of the same feed.
    """
    lines = read_source_lines(spark, source)
    text = F.col("line_text")
    is_data = F.col("line_no") > 1
    is_valid_header = is_well_formed = F.lit(False)
    for spec in CSV_FEEDS:
        matches_feed = F.col("feed") == spec.name
        is_valid_header |= matches_feed & text.eqNullSafe(",".join(spec.columns))
        is_well_formed |= matches_feed & is_valid_record(text, len(spec.columns))

    file_stats = lines.groupBy("feed", "file_name").agg(
        F.bool_or((F.col("line_no") == 1) & is_valid_header).alias("header_ok"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & ~is_well_formed).alias("broken_lines"),
        F.count_if(is_data & text.isNotNull()).alias("texts"),
    )
    # Counting first occurrences needs only aggregates, even for heavily duplicated lines.
    first_occurrences = (
        lines.filter(is_data & text.isNotNull())
        .groupBy("feed", "line_text")
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
        .groupBy("feed", "file_name")
        .agg(F.count("*").alias("firsts"))
    )
    audited = file_stats.join(first_occurrences, ["feed", "file_name"], "left")
    duplicate_count = F.col("texts") - coalesce_zero("firsts")
    return audited.withColumn("repeated_lines", duplicate_count).drop("texts", "firsts")


@freeing_stages()
def purchase_csv_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse purchase lines into the typed table ``purchases`` and quarantine those that fail.

    Returns the stored rows, one per valid line, including duplicates.
    """
    store = Store(spark, output_dir)
    _ingest(store, read_data_lines(spark, source, PURCHASES), PURCHASES)
    return store.read(PURCHASES.name)


def customer_csv_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse customer lines into the typed table ``customers`` and quarantine those that fail.

    Returns every line with its parsed values or its ``problem``, so errors can be fixed upstream.
    """
    parsed = _ingest(
        Store(spark, output_dir), read_data_lines(spark, source, CUSTOMERS), CUSTOMERS
    )
    return parsed.select("line_id", *CUSTOMERS.columns, "problem")


@freeing_stages()
def product_csv_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build ``dim_product`` directly from CSV text, keeping the first valid line per product."""
    parsed = materialize(
        parse_records(read_data_lines(spark, source, PRODUCTS), PRODUCTS)
    )
    valid, too_long = validate_rows(
        parsed.filter(F.col("problem").isNull()), max_length_rules(PRODUCTS)
    )
    deduped = get_earliest_records(
        valid.select("line_id", *PRODUCTS.columns), PRODUCTS.key, by="line_id"
    )
    dim_rows = keyed_dimension(deduped, DIM_PRODUCT)
    duplicates = valid.join(dim_rows.select("line_id"), "line_id", "anti")
    rejected = union_all(
        [
            _get_malformed_records(parsed),
            too_long.select(*_LINEAGE_COLUMNS, "problem", "reason"),
            duplicates.select(
                *_LINEAGE_COLUMNS,
                "problem",
                F.lit("product_id came before").alias("reason")
            ),
        ]
    )
    store = Store(spark, output_dir)
    with store.change() as txn:
        require_unused_keys(txn, DIM_PRODUCT)
        run_concurrently(
            spark,
            partial(txn.replace, DIM_PRODUCT.name, dim_rows.drop("line_id")),
            partial(txn.replace, get_quarantine_name(DIM_PRODUCT.name), rejected),
        )
    return store.read(DIM_PRODUCT.name)


def _ingest(store: Store, lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse lines once, commit valid and quarantined rows together, and return all rows."""
    is_valid = F.col("problem").isNull()
    text_if_invalid = F.when(~is_valid, F.col("line_text"))
    parsed = materialize(
        parse_records(lines, spec).withColumn("line_text", text_if_invalid)
    )
    valid = parsed.filter(is_valid).select("line_id", *spec.columns)
    with store.change() as txn:
        run_concurrently(
            store.spark,
            partial(txn.replace, spec.name, valid),
            partial(
                txn.replace,
                get_quarantine_name(spec.name),
                _get_malformed_records(parsed),
            ),
        )
    return parsed


def _get_malformed_records(parsed: DataFrame) -> DataFrame:
    reason = F.concat(F.lit("bad "), "problem")
    malformed = parsed.filter(F.col("problem").isNotNull())
    return malformed.select(*_LINEAGE_COLUMNS, "problem", reason.alias("reason"))
