"""A common interface to the retailer's tables, backed by raw files, DataFrames or a warehouse."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import Period, date_key_to_date
from shelflift.functions.labels import ad_channel
from shelflift.operators.joins import KeyProfile, lookup_join
from shelflift.schemas import (
    CAMPAIGNS,
    CUSTOMERS,
    DIMENSIONS,
    FACT,
    PRODUCTS,
    PURCHASES,
    TIMESTAMP_NTZ,
    TableSpec,
)
from shelflift.sources.inputs import MissingInputError, read_input, with_defaults
from shelflift.sources.store import Store


class Sales:
    """A job's input tables, each loaded lazily on first access."""

    def __init__(
        self, load_table: Callable[[TableSpec], DataFrame], repeats: bool = True
    ) -> None:
        self._open_table = load_table
        self._repeats = repeats
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, line_breaks: bool | None = None
    ) -> "Sales":
        """Create a source from the Parquet or CSV tables in an input folder.

        Pass ``line_breaks=False`` to skip multiline detection if no quoted CSV field spans lines.
        """
        return cls(partial(read_input, spark, str(folder), line_breaks=line_breaks))

    @classmethod
    def from_frames(cls, *, repeats: bool = True, **frames: DataFrame) -> "Sales":
        """Create a source from named DataFrames: ``from_frames(purchases=spark.table(...))``.

        Pass ``repeats=False`` if purchases are already deduplicated; it saves most jobs a shuffle.
        """

        def load_table(spec: TableSpec) -> DataFrame:
            if spec.name not in frames:
                raise MissingInputError(f"no DataFrame was given for {spec.name}")
            return with_defaults(frames[spec.name], spec)

        return cls(load_table, repeats)

    @classmethod
    def from_star(
        cls,
        fact: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        campaigns: DataFrame,
    ) -> "Sales":
        """Create a source from the fact and dimension tables of a loaded star schema.

        Surrogate keys serve as customer and product ids, which avoids joining the fact table to
        the two large dimensions. The fact table stores only dates, so all timestamps are midnight.
        """
        joined_df = lookup_join(
            fact, campaigns.select("campaign_sk", "campaign_id"), "campaign_sk"
        )
        purchases = joined_df.withColumnsRenamed(
            {"customer_sk": "customer_id", "product_sk": "product_id"}
        )
        return cls.from_frames(
            repeats=False,
            purchases=purchases.withColumn(
                "transaction_date", date_key_to_date().cast(TIMESTAMP_NTZ)
            ),
            customers=customers.withColumn("customer_id", F.col("customer_sk")),
            products=products.withColumn("product_id", F.col("product_sk")),
            campaigns=campaigns,
        )

    def with_purchases(self, purchases: DataFrame) -> "Sales":
        """Return a copy using already deduplicated ``purchases``, such as a delivery or batch."""
        return Sales(
            lambda spec: purchases if spec is PURCHASES else self.table(spec), False
        )

    def table(self, spec: TableSpec) -> DataFrame:
        """Return a source table, including any duplicate rows."""
        if spec.name not in self._tables:
            self._tables[spec.name] = self._open_table(spec)
        return self._tables[spec.name]

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def campaigns(self) -> DataFrame:
        return self.table(CAMPAIGNS)

    @cached_property
    def key_profile(self) -> KeyProfile:
        """The hot customer, product and campaign keys, computed once and shared by all joins."""
        purchases = self.table(PURCHASES)
        join_keys = [
            dimension.key
            for dimension in DIMENSIONS
            if dimension.key in purchases.columns
        ]
        return KeyProfile(purchases, *join_keys)

    def purchases(
        self, *columns: Column | str, where: Column | None = None
    ) -> DataFrame:
        """Return the id and ``columns`` (default: all) of distinct purchases matching ``where``.

        Rows with the same id are exact duplicates, so deduplicating on the selected columns is
        enough. This reduces shuffle size, and each task removes its duplicates before the shuffle.
        """
        df = self.table(PURCHASES)
        if where is not None:
            df = df.filter(where)
        if columns:
            df = df.select(PURCHASES.key, *columns)
        return df.distinct() if self._repeats else df

    def attach(
        self,
        purchases: DataFrame,
        spec: TableSpec,
        *columns: Column | str,
        how: str = "left",
    ) -> DataFrame:
        """Enrich purchases with customer, product or campaign columns using a skew-aware join."""
        lookup_df = self.table(spec).select(spec.key, *columns)
        return lookup_join(
            purchases, lookup_df, spec.key, how, profile=self.key_profile
        )

    def only_known(self, purchases: DataFrame, spec: TableSpec) -> DataFrame:
        """Return the purchases whose foreign key exists in ``spec``'s table."""
        return self.attach(purchases, spec, how="semi")

    def forget_unknown(self, purchases: DataFrame, spec: TableSpec) -> DataFrame:
        """Return all purchases, setting foreign keys with no match in ``spec``'s table to null."""
        joined_df = self.attach(purchases, spec, F.col(spec.key).alias("known_id"))
        return joined_df.withColumn(spec.key, F.col("known_id")).drop("known_id")

    def with_ad_channel(self, purchases: DataFrame) -> DataFrame:
        """Replace ``campaign_id`` with the campaign's ``channel``, defaulting to 'organic'."""
        joined_df = self.attach(purchases, CAMPAIGNS, "channel")
        return joined_df.withColumn("channel", ad_channel()).drop("campaign_id")


Source = str | Sales


def open_inputs(
    spark: SparkSession, source: Source, line_breaks: bool | None = None
) -> Sales:
    """Open the raw tables, for jobs that need business keys, full timestamps or rejected rows."""
    return (
        source
        if isinstance(source, Sales)
        else Sales.from_folder(spark, source, line_breaks)
    )


def open_sales(
    spark: SparkSession, source: Source, period: Period | None = None
) -> Sales:
    """Open the star schema if ``source`` is a loaded warehouse folder, otherwise the raw tables.

    If ``period`` is given, the stored fact table is pruned to the matching monthly partitions, and
    file statistics are used to skip the days outside the period.
    """
    warehouse = None if isinstance(source, Sales) else Store(spark, source).snapshot()
    if warehouse is None or FACT.name not in warehouse.tables:
        return open_inputs(spark, source)
    fact = warehouse.read(FACT.name, period and period.months)
    dimensions = (warehouse.read(dimension.name) for dimension in DIMENSIONS)
    return Sales.from_star(
        fact.filter(period.contains_key()) if period else fact, *dimensions
    )
