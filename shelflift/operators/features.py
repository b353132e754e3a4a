"""Numeric purchase features. Campaign attributes are excluded to avoid label leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflift.functions.dates import is_weekend
from shelflift.functions.labels import fill_null_label
from shelflift.operators.joins import KeyProfile, lookup_join

FEATURES = (
    "age",
    "loyalty_tier_enc",
    "email_opt_in_int",
    "day_of_week",
    "quarter",
    "is_weekend_int",
    "month",
    "product_category_enc",
    "base_price",
    "discount_pct",
    "quantity",
)

# String columns that are label-encoded as ``<name>_enc`` using the category index.
CATEGORICAL_FEATURES = ("loyalty_tier", "product_category")

# Feature names before encoding.
RAW_FEATURES = tuple(name.removesuffix("_enc") for name in FEATURES)


def customer_features(customers: DataFrame) -> DataFrame:
    """Return features for customers with a non-null ``age`` and ``email_opt_in``."""
    return customers.dropna(subset=["age", "email_opt_in"]).select(
        "customer_id",
        "age",
        fill_null_label("loyalty_tier").alias("loyalty_tier"),
        F.col("email_opt_in").cast("int").alias("email_opt_in_int"),
    )


def product_features(products: DataFrame) -> DataFrame:
    """Return features for products that have a list price."""
    return products.dropna(subset=["base_price"]).select(
        "product_id",
        fill_null_label("category").alias("product_category"),
        F.col("base_price").cast("double"),
    )


def calendar_features(date_col: str = "day") -> dict[str, Column]:
    """Return calendar feature expressions for the purchase date. Weekdays start at Monday = 0."""
    return {
        "day_of_week": F.weekday(date_col),
        "quarter": F.quarter(date_col),
        "is_weekend_int": is_weekend(date_col).cast("int"),
        "month": F.month(date_col),
    }


def with_features(
    purchases: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    how: str,
    profile: KeyProfile,
    spread_by: str = "transaction_id",
) -> DataFrame:
    """Add all features to purchases with a ``day`` column, leaving categoricals unencoded."""
    for features_df in (customer_features(customers), product_features(products)):
        join_key = features_df.columns[0]
        purchases = lookup_join(
            purchases, features_df, join_key, how, profile=profile, spread_by=spread_by
        )
    discount = F.col("discount_pct").cast("double")
    return purchases.withColumns({**calendar_features(), "discount_pct": discount})


def build_category_index(
    examples: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
    weight: str | None = None,
) -> DataFrame:
    """Return ``feature``, ``value``, ``code`` and ``example_count`` for each category.

    Codes are assigned in Unicode code point order within each feature.
    """
    weighted_df = examples.select(
        *categorical_cols, (F.col(weight) if weight else F.lit(1)).alias("weight")
    )
    unpivoted_df = weighted_df.unpivot(
        "weight", list(categorical_cols), "feature", "value"
    )
    counts = unpivoted_df.groupBy("feature", "value").agg(
        F.sum("weight").alias("example_count")
    )
    code = F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1
    return counts.select("feature", "value", code.alias("code"), "example_count")


def encode(
    df: DataFrame,
    category_index: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Label-encode categorical columns using a stored category index. Unseen values become null."""
    encoded_df = df
    profile = KeyProfile(df, *categorical_cols)
    for name in categorical_cols:
        codes = category_index.filter(F.col("feature") == name).select(
            F.col("value").alias(name), F.col("code").alias(f"{name}_enc")
        )
        encoded_df = lookup_join(
            encoded_df, codes, name, profile=profile, spread_by=F.struct(*df.columns)
        )
    return encoded_df.drop(*categorical_cols)
