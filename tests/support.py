"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelflift import schemas
from shelflift.definitions import load_sql_definition
from shelflift.session import build_session

TABLES = {
    spec.name: spec
    for spec in (
        schemas.PURCHASES,
        schemas.CUSTOMERS,
        schemas.PRODUCTS,
        schemas.CAMPAIGNS,
        schemas.PURCHASE_FEED,
        schemas.CUSTOMER_FEED,
        schemas.CSV_LINES,
        schemas.IMPRESSIONS,
    )
}


def start_session() -> SparkSession:
    """Start a session in a time zone with DST, since results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny queries, which do not benefit from the optimising (C2) JIT.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def session_with(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


# Disable automatic broadcasts and partition coalescing so small inputs get large-input plans.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_purchase(number, customer_id="c1", campaign=None, amount=10, **others) -> dict:
    """Build a purchase row, ad-exposed if it has a campaign. ``others`` overrides any column."""
    return {
        "transaction_id": f"t{number:04d}",
        "customer_id": customer_id,
        "product_id": "p1",
        "transaction_date": datetime(2024, 6, 1, 12),
        "quantity": 1,
        "unit_price": amount,
        "discount_pct": 0,
        "total_amount": amount,
        "channel": "web",
        "campaign_id": campaign,
        "ad_exposed": campaign is not None,
    } | others


def make_delivery(delivery_id: int, row: dict) -> dict:
    return {"delivery_id": delivery_id, "received_at": datetime(2024, 12, 1, 5)} | row


def campaign(campaign_id: str, channel="search", budget=1000, **others) -> dict:
    return {
        "campaign_id": campaign_id,
        "campaign_name": f"Campaign {campaign_id}",
        "channel": channel,
        "target_category": "Games",
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 12, 31),
        "budget_usd": budget,
    } | others


def customers(*ids: str) -> list[dict]:
    return [
        {"customer_id": customer_id, "age": 40, "email_opt_in": True}
        for customer_id in ids
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    schema = to_arrow_schema(TABLES[table_name].schema)
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_rows = [
        row
        | {
            key: Decimal(str(row[key]))
            for key in decimal_cols
            if row.get(key) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as a Parquet directory. Tables not provided are empty."""
    for table_name in TABLES:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def add_file(folder: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Add a Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{part_number}.parquet")


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over an input folder's tables."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(folder) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by_key(result: DataFrame | pa.Table, *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(result)
    indexed = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(indexed) == len(rows), f"{key} is not unique"
    return indexed


def column(result: DataFrame | pa.Table, key_col: str, value_col: str) -> dict:
    return {key: row[value_col] for key, row in index_by_key(result, key_col).items()}


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a small tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    dtypes = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert dtypes[0] == dtypes[1], dtypes
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if actual.columns == expected.columns:
        return
    for row, expected_row in zip(
        collect_rows(actual), collect_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, row.values(), expected_row.values())
        ), f"{row}\n!= {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, job: Callable, folder: str
) -> None:
    assert_same(result, run_sql(folder, load_sql_definition(job)))


def _is_close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-7)
    return first == second
