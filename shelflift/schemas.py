"""Schemas for the raw input tables and the star schema they are loaded into."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(10, 2)
FRACTION = DecimalType(5, 2)
AMOUNT = DecimalType(12, 2)
FEED_DECIMAL = DecimalType(16, 4)


def _struct(columns: Mapping[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the constraints that the warehouse enforces on it.

    ``key`` is the business key, ``required`` lists the non-nullable columns, ``limits`` gives
    maximum string lengths in code points, and ``defaults`` fills columns missing from an input.
    """

    name: str
    types: Mapping[str, DataType]
    key: str
    required: tuple[str, ...] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return _struct(self.types)


CUSTOMERS = TableSpec(
    name="customers",
    types={
        "customer_id": TEXT,
        "age": INT,
        "gender": TEXT,
        "region": TEXT,
        "loyalty_tier": TEXT,
        "signup_date": DATE,
        "email_opt_in": BOOLEAN,
    },
    key="customer_id",
    required=("customer_id",),
    limits={"customer_id": 10, "gender": 10, "region": 100, "loyalty_tier": 20},
)

PRODUCTS = TableSpec(
    name="products",
    types={
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "base_price": PRICE,
        "margin_pct": FRACTION,
        "brand": TEXT,
    },
    key="product_id",
    required=("product_id",),
    limits={"product_id": 10, "product_name": 255, "category": 50, "brand": 255},
)

# ``channel`` is the advertising channel on a campaign and the sales channel on a purchase.
CAMPAIGNS = TableSpec(
    name="campaigns",
    types={
        "campaign_id": TEXT,
        "campaign_name": TEXT,
        "channel": TEXT,
        "target_category": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "budget_usd": AMOUNT,
        "cpm": DecimalType(6, 2),
        "target_audience": TEXT,
    },
    key="campaign_id",
    required=("campaign_id",),
    limits={
        "campaign_id": 10,
        "campaign_name": 255,
        "channel": 50,
        "target_category": 50,
        "target_audience": 50,
    },
)

PURCHASES = TableSpec(
    name="purchases",
    types={
        "transaction_id": TEXT,
        "customer_id": TEXT,
        "product_id": TEXT,
        "transaction_date": TIMESTAMP_NTZ,
        "quantity": INT,
        "unit_price": PRICE,
        "discount_pct": FRACTION,
        "total_amount": AMOUNT,
        "channel": TEXT,
        "campaign_id": TEXT,
        "ad_exposed": BOOLEAN,
    },
    key="transaction_id",
    required=("transaction_id", "ad_exposed"),
    limits={"transaction_id": 15, "channel": 20},
    defaults={"ad_exposed": False},
)

# Feeds carry full rows plus delivery metadata. Per business key, a higher delivery_id is newer.
FEED_METADATA_TYPES = {"delivery_id": BIGINT, "received_at": TIMESTAMP_NTZ}

PURCHASE_FEED = replace(
    PURCHASES,
    name="purchase_feed",
    types={
        **FEED_METADATA_TYPES,
        **PURCHASES.types,
        "quantity": BIGINT,
        "unit_price": FEED_DECIMAL,
        "discount_pct": FEED_DECIMAL,
        "total_amount": FEED_DECIMAL,
    },
)

CUSTOMER_FEED = replace(
    CUSTOMERS, name="customer_feed", types={**FEED_METADATA_TYPES, **CUSTOMERS.types}
)

# Ad server log. ``held_out`` marks a holdout impression, where the ad was deliberately withheld.
IMPRESSIONS = TableSpec(
    name="ad_impressions",
    types={
        "impression_id": BIGINT,
        "customer_id": TEXT,
        "campaign_id": TEXT,
        "impression_time": TIMESTAMP_NTZ,
        "held_out": BOOLEAN,
    },
    key="impression_id",
)

CSV_LINES = TableSpec(
    name="csv_lines",
    types={
        "line_id": BIGINT,
        "feed": TEXT,
        "file_name": TEXT,
        "line_no": INT,
        "line_text": TEXT,
    },
    key="line_id",
)

# Tables delivered as raw CSV text. A line's ``feed`` column holds one of these table names.
CSV_FEEDS = (CUSTOMERS, PRODUCTS, PURCHASES)


@dataclass(frozen=True)
class Dimension:
    """A dimension table: a raw source table plus a dense surrogate key."""

    entity: str
    source: TableSpec

    @property
    def name(self) -> str:
        return f"dim_{self.entity}"

    @property
    def key(self) -> str:
        return self.source.key

    @property
    def surrogate_key(self) -> str:
        return f"{self.entity}_sk"

    @property
    def schema(self) -> StructType:
        return _struct({self.surrogate_key: BIGINT, **self.source.types})


DIM_CUSTOMER = Dimension("customer", CUSTOMERS)
DIM_PRODUCT = Dimension("product", PRODUCTS)
DIM_CAMPAIGN = Dimension("campaign", CAMPAIGNS)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_CAMPAIGN)

DIM_DATE = TableSpec(
    name="dim_date",
    types={
        "date_sk": INT,
        "full_date": DATE,
        "year": INT,
        "quarter": INT,
        "month": INT,
        "month_name": TEXT,
        "week": INT,
        "day_of_week": INT,
        "day_name": TEXT,
        "is_weekend": BOOLEAN,
    },
    key="full_date",
    required=("date_sk", "full_date"),
)

FACT = TableSpec(
    name="fact_transactions",
    types={
        "transaction_sk": BIGINT,
        "transaction_id": TEXT,
        "customer_sk": BIGINT,
        "product_sk": BIGINT,
        "campaign_sk": BIGINT,
        "date_sk": INT,
        "quantity": INT,
        "unit_price": PRICE,
        "discount_pct": FRACTION,
        "total_amount": AMOUNT,
        "channel": TEXT,
        "ad_exposed": BOOLEAN,
    },
    key="transaction_id",
    required=("transaction_sk", "transaction_id", "ad_exposed"),
)

STAR_TABLES = (DIM_DATE, *DIMENSIONS, FACT)
