"""Test data splits, model fits and metrics against NumPy and synthetic data with a known signal."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from shelflift import jobs
from shelflift.sources.store import Store
from tests.support import (
    index_by_key,
    campaign,
    column,
    customers,
    make_delivery,
    make_purchase,
    collect_rows,
    write_inputs,
)


def generate_seasonal_tables() -> dict[str, list[dict]]:
    """Generate a May-August ad exposure peak that tree models can fit but linear models cannot."""
    rng = random.Random(5)

    def make_random_purchase(index):
        timestamp = datetime(2024, 1, 1) + timedelta(days=rng.randrange(366))
        return make_purchase(
            index,
            f"c{rng.randrange(40)}",
            product_id=f"p{rng.randrange(200)}",
            transaction_date=timestamp,
            ad_exposed=rng.random() < (0.95 if 5 <= timestamp.month <= 8 else 0.05),
        )

    feed = [
        make_delivery(i, make_random_purchase(i) | {"transaction_id": None})
        for i in range(300)
    ]
    overrides = [{"customer_id": "new"}, {"quantity": None}, {"product_id": "rare"}]
    unscorable_rows = [
        feed[i] | override | {"delivery_id": -1 - i}
        for i, override in enumerate(overrides)
    ]
    return {
        "purchases": [make_random_purchase(i) for i in range(2_000)],
        "customers": [
            {"customer_id": f"c{i}", "age": 20 + i, "email_opt_in": i % 2 == 0}
            for i in range(40)
        ],
        "products": [{"product_id": f"p{i}", "base_price": i} for i in range(200)]
        + [{"product_id": "rare", "base_price": 1, "category": "never sold"}],
        "purchase_feed": unscorable_rows + feed,
    }


@pytest.fixture(scope="module")
def seasonal(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("seasonal"), **generate_seasonal_tables()
    )


def test_ad_responsive_customers_rank_above_organic_buyers(spark, tmp_path):
    rng = random.Random(8)
    segment_rates = {"responsive": 0.8, "habitual": 0.03}
    customer_rates = {
        f"{segment}{i}": rate
        for segment, rate in segment_rates.items()
        for i in range(150)
    }
    rows = [
        make_purchase(
            i,
            customer_id,
            "A" if rng.random() < customer_rates[customer_id] else None,
            transaction_date=datetime(2024, 1, 1) + timedelta(days=rng.randrange(366)),
        )
        for i, customer_id in enumerate(list(customer_rates) * 15)
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        purchases=rows,
        customers=[*customers(*customer_rates), {"customer_id": "silent"}],
        campaigns=[campaign("A")],
    )
    output_dir = str(tmp_path / "out")
    ranking = index_by_key(
        jobs.customer_conversion_ranking(spark, input_dir, output_dir), "place"
    )
    assert sorted(ranking) == list(range(1, 302))
    assert (ranking[1]["decile"], ranking[301]["decile"]) == (1, 10)
    top_customer_ids = [ranking[rank]["customer_id"] for rank in range(1, 151)]
    assert (
        sum(customer_id.startswith("responsive") for customer_id in top_customer_ids)
        >= 145
    )
    assert collect_rows(Store(spark, output_dir).read("conversion_auc"))[0]["auc"] > 0.8
