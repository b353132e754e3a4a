"""Parse raw CSV lines into typed rows and flag malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.csv_text import (
    unquote_field,
    is_valid_record,
    split_raw_fields,
    parse_value,
)
from shelflift.schemas import TableSpec

BAD_HEADER, BAD_STRUCTURE = "header", "structure"


def parse_records(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the typed columns of ``spec`` and a ``problem`` column to ``read_data_lines`` output.

    ``problem`` is 'header' for a line flagged as ``stray``, and 'structure' for one that is null,
    incorrectly quoted or has the wrong number of fields. Otherwise it names the first column that
    is malformed, or required but empty. It is null for valid lines, and the typed columns are
    populated only for those lines.
    """
    line = F.col("line_text")
    split_df = lines.withColumn(
        "_fields",
        F.when(is_valid_record(line, len(spec.columns)), split_raw_fields(line)),
    )
    unquoted_df = split_df.withColumns(
        {
            f"_{name}": unquote_field(F.get("_fields", i))
            for i, name in enumerate(spec.columns)
        }
    )
    typed_df = unquoted_df.withColumns(
        {
            name: parse_value(F.col(f"_{name}"), dtype)
            for name, dtype in spec.types.items()
        }
    )

    problem = F.when(F.col("stray"), BAD_HEADER).when(
        F.col("_fields").isNull(), BAD_STRUCTURE
    )
    for name in spec.columns:
        is_invalid = F.col(name).isNull()
        if name not in spec.required:
            is_invalid &= F.col(f"_{name}").isNotNull()
        problem = problem.when(is_invalid, name)

    is_valid = F.col("problem").isNull()
    value_cols = [F.when(is_valid, F.col(name)).alias(name) for name in spec.columns]
    return typed_df.withColumn("problem", problem).select(
        *lines.columns, *value_cols, "problem"
    )
