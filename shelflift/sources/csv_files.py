"""Read and write UTF-8 CSV files with a header and RFC 4180 quoting. Empty fields are null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fail on a mismatched header or a malformed record instead of producing nulls.
STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False}


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a file, or of one file in a folder."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def has_line_breaks(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether any line has unbalanced quotes, indicating a possible multiline field."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines = spark.read.text(list(paths))
    return not lines.filter(
        F.col("value").contains('"') & (quote_count % 2 == 1)
    ).isEmpty()


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    line_breaks: bool | None = True,
) -> DataFrame:
    """Read CSV files with an explicit schema.

    If ``line_breaks`` is True, quoted fields may span lines, but each file is read by a single
    task. If False, files can be split across tasks at any line boundary. If None, multiline fields
    are detected by a parallel scan that is much cheaper than parsing.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, paths)
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, **STRICT_READ_OPTIONS, multiLine=line_breaks
    )
    return reader.csv(list(paths))


def write_csv(
    rows: DataFrame,
    folder: str,
    mode: str = "errorifexists",
    rows_per_file: int = 2_000_000,
) -> None:
    """Write CSV files to a folder, keeping each small enough for a single task to read."""
    # Casting to string separates date and time with a space and omits zero fractional seconds.
    timestamp_columns = [
        name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
    ]
    formatted_df = rows.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_columns}
    )
    writer = formatted_df.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
    )
    writer.csv(folder, mode)
