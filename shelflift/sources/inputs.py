"""Locate and read the raw tables in an input folder.

A table is ``<name>.parquet`` or ``<name>.csv``; either may be one file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelflift.schemas import PURCHASES, TEXT, TableSpec
from shelflift.session import estimate_size_bytes, tune_partitioning
from shelflift.sources.csv_files import (
    CSV_OPTIONS,
    STRICT_READ_OPTIONS,
    read_csv_header,
    read_csv,
)
from shelflift.sources.files import FileSystem, child

_TABLE_ALIASES = {PURCHASES.name: ("transactions",)}


class MissingInputError(FileNotFoundError):
    """Raised when an input table does not exist."""


def get_file_names(spec: TableSpec) -> tuple[str, ...]:
    """Return the accepted base file names for a table: its name and any aliases."""
    return (spec.name, *_TABLE_ALIASES.get(spec.name, ()))


def resolve_table_path(spark: SparkSession, folder: str, spec: TableSpec) -> str:
    """Return the path of a table in an input folder."""
    fs = FileSystem(spark, folder)
    for name in get_file_names(spec):
        for extension in ("parquet", "csv"):
            path = child(folder, f"{name}.{extension}")
            if fs.exists(path):
                return path
    raise MissingInputError(
        f"{folder} holds neither {spec.name}.parquet nor {spec.name}.csv"
    )


def read_input(
    spark: SparkSession, folder: str, spec: TableSpec, line_breaks: bool | None = None
) -> DataFrame:
    """Read a raw table with its declared schema. ``line_breaks`` is passed to ``read_csv``."""
    path = resolve_table_path(spark, folder, spec)
    schema = _resolve_file_schema(spark, path, spec)
    if path.endswith(".csv"):
        df = read_csv(spark, [path], schema, line_breaks)
    else:
        df = spark.read.schema(schema).parquet(path)
    tune_partitioning(spark, estimate_size_bytes(df))
    return with_defaults(df, spec)


def stream_input(
    spark: SparkSession, path: str, spec: TableSpec, batch_bytes: int
) -> DataFrame:
    """Read the table at ``path`` as a file stream, in micro-batches of about ``batch_bytes``."""
    tune_partitioning(spark, min(FileSystem(spark, path).size(path), batch_bytes))
    reader = spark.readStream.schema(_resolve_file_schema(spark, path, spec))
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if path.endswith(".csv"):
        reader = reader.format("csv").options(
            **CSV_OPTIONS, **STRICT_READ_OPTIONS, multiLine=True
        )
    else:
        reader = reader.format("parquet")
    if not FileSystem(spark, path).is_folder(path):
        # The file stream source requires a directory or a glob, so match a single file by glob.
        parent, name = path.rsplit("/", 1)
        path = child(parent, "{" + name + "}")
    return with_defaults(reader.load(path), spec)


def with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, using defaults for columns missing from ``df``."""
    defaults = {
        name: value for name, value in spec.defaults.items() if name not in df.columns
    }
    return df.select(
        *(
            F.lit(defaults[name]).alias(name) if name in defaults else name
            for name in spec.columns
        )
    )


def _resolve_file_schema(spark: SparkSession, path: str, spec: TableSpec) -> StructType:
    """Return the read schema: the files' columns, in file order, with their declared types."""
    is_csv = path.endswith(".csv")
    if not (is_csv or spec.defaults) or not FileSystem(spark, path).holds_data(path):
        return spec.schema
    file_columns = (
        read_csv_header(spark, path) if is_csv else spark.read.parquet(path).columns
    )
    names = [name.lower() for name in file_columns]
    return StructType([StructField(name, spec.types.get(name, TEXT)) for name in names])
