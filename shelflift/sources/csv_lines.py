"""Read raw CSV files as a table of numbered, unparsed lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.operators.joins import lookup_join
from shelflift.operators.ordering import with_prefix_sum
from shelflift.schemas import CAMPAIGNS, CSV_FEEDS, CSV_LINES, TableSpec
from shelflift.sources.files import FileSystem
from shelflift.sources.inputs import MissingInputError
from shelflift.sources.sales import Sales, Source, open_inputs
from shelflift.sources.scratch import materialize

# Feed name for files whose header matches no known table.
UNKNOWN_FEED = "unknown"


def read_source_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``csv_lines`` table, falling back to the raw files in the source folder."""
    table = _read_lines_table(spark, source)
    return read_lines(spark, str(source)) if table is None else table


def read_data_lines(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    """Read the non-header lines of the files for ``spec``'s table.

    When reading raw files from a folder, a file with an unrecognized header may have been intended
    for this table. All its lines are included and flagged as ``stray`` so they can be reported.
    """
    is_data_line = (F.col("feed") == spec.name) & (F.col("line_no") > 1)
    lines = _read_lines_table(spark, source)
    is_unknown_feed = F.lit(False)
    if lines is None:
        lines = read_lines(spark, str(source))
        is_unknown_feed = F.col("feed") == UNKNOWN_FEED
    return (
        lines.filter(is_data_line | is_unknown_feed)
        .withColumn("stray", is_unknown_feed)
        .drop("feed")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as numbered lines with the ``csv_lines`` schema.

    Only hidden files are skipped, and compressed files are decompressed. Each file is assigned to
    a table by matching its header case-insensitively. Every line is a separate record, so an
    unclosed quote cannot affect later lines. Large files are read in blocks, and each block's line
    numbers are offset by the line count of the preceding blocks.
    """
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    prefix = FileSystem(spark, folder).encoded_path(folder) + "/"
    path = F.col("_metadata.file_path")
    relative_path = F.substr(path, F.instr(path, prefix) + len(prefix))
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    lines = materialize(
        text_df.select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )

    block_key = ["file_name", "block"]
    block_stats = lines.groupBy(*block_key).agg(
        F.count("*").alias("lines"),
        F.min("position").alias("first"),
        F.min_by("line_text", "position").alias("opening"),
    )
    file_window = Window.partitionBy("file_name")
    offsets = with_prefix_sum(block_stats, block_key, F.col("lines"), "before").select(
        *block_key,
        (F.col("before") - F.col("first") + 1).alias("shift"),
        F.min("before").over(file_window).alias("before_file"),
        _detect_feed(F.min_by("opening", "block").over(file_window)).alias("feed"),
    )
    line_id = F.col("position") + F.col("shift")
    return lookup_join(
        lines, materialize(offsets), block_key, "inner", spread_by="position"
    ).select(
        line_id.alias("line_id"),
        "feed",
        "file_name",
        (line_id - F.col("before_file")).cast("int").alias("line_no"),
        "line_text",
    )


def _read_lines_table(spark: SparkSession, source: Source) -> DataFrame | None:
    try:
        return open_inputs(spark, source).table(CSV_LINES)
    except MissingInputError:
        if isinstance(source, Sales):
            raise
        return None


def _detect_feed(header: Column) -> Column:
    normalized = F.lower(F.regexp_replace(header, r'["\s\uFEFF]', ""))
    feeds = [
        F.when(normalized == ",".join(spec.columns), spec.name)
        for spec in (*CSV_FEEDS, CAMPAIGNS)
    ]
    return F.coalesce(*feeds, F.lit(UNKNOWN_FEED))
