"""Test reports on small inputs against hand-calculated values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shelflift import jobs
from tests.support import (
    campaign,
    customers,
    make_delivery,
    make_purchase,
    collect_rows,
    write_inputs,
)

NOON = datetime(2024, 3, 1, 12)
THIRTY_DAYS = timedelta(days=30)
ONE_MICROSECOND = timedelta(microseconds=1)

PRODUCTS = [
    {"product_id": "p1", "category": "Games", "brand": "Acme", "margin_pct": "0.25"}
    | {"base_price": "10.05"},
    {"product_id": "p2", "category": "Pantry", "brand": "acme", "margin_pct": "0.50"},
]


@pytest.fixture
def rows_of(spark, tmp_path):
    """Run a job on the given tables. Default budgets are 1,000 for campaign A and 0 for B."""

    def run_job(job, **tables) -> list[tuple]:
        defaults = {
            "customers": customers("c1", "c2", "c3", "c4", "c5"),
            "products": PRODUCTS,
            "campaigns": [campaign("A", cpm=4), campaign("B", budget=0, cpm=4)],
        }
        result = job(spark, write_inputs(tmp_path, **defaults | tables))
        return sorted(tuple(row.values()) for row in collect_rows(result))

    return run_job


def make_purchase_at(timestamp: datetime, *args, **kwargs) -> dict:
    return make_purchase(*args, transaction_date=timestamp, **kwargs)


def make_impression(
    impression_id, customer_id, timestamp=NOON, held_out=False, campaign_id="A"
) -> dict:
    return {
        "impression_id": impression_id,
        "customer_id": customer_id,
        "campaign_id": campaign_id,
        "impression_time": timestamp,
        "held_out": held_out,
    }


# Two simultaneous touches, with organic purchases at that time, 30 days later, and just after that.
JOURNEY = [
    make_purchase_at(NOON, 1, "c1", None, 8),
    make_purchase_at(NOON, 2, "c1", "A", 100),
    make_purchase_at(NOON, 3, "c1", "B", 60),
    make_purchase_at(NOON + THIRTY_DAYS, 4, "c1", None, 40),
    make_purchase_at(NOON + THIRTY_DAYS + ONE_MICROSECOND, 5, "c1", None, 1000),
    make_purchase_at(NOON, 6, "c2", "A", 6),
    make_purchase_at(NOON, 7, "stranger", "A", 1000),
]


def test_last_touch_looks_back_exactly_thirty_days_and_breaks_ties_by_id(rows_of):
    assert rows_of(jobs.lookback_last_touch, purchases=JOURNEY) == [
        ("t0001", 8, "t0003", "B", 0),
        ("t0002", 100, "t0002", "A", 0),
        ("t0003", 60, "t0003", "B", 0),
        ("t0004", 40, "t0003", "B", 43_200),
        ("t0005", 1000, None, None, None),
        ("t0006", 6, "t0006", "A", 0),
    ]


def test_linear_attribution_splits_credit_across_campaigns_in_lookback_window(rows_of):
    assert rows_of(jobs.lookback_linear_attribution, purchases=JOURNEY) == [
        ("A", 5, 3.0, 110.0, 0.11),
        ("B", 4, 2.0, 104.0, None),
    ]


def test_new_to_brand_counts_all_purchases_tied_for_first(rows_of):
    purchases = [
        make_purchase_at(NOON, 1, "c1", "A", 10),
        make_purchase_at(NOON, 2, "c1", "A", 20),
        make_purchase_at(NOON + ONE_MICROSECOND, 3, "c1", "A", 40),
        make_purchase_at(NOON + ONE_MICROSECOND, 4, "c1", "A", 80, product_id="p2"),
        make_purchase_at(NOON, 5, "c2", None),
        make_purchase_at(NOON + ONE_MICROSECOND, 6, "c2", "B"),
    ]
    assert rows_of(jobs.new_to_brand, purchases=purchases) == [
        ("A", 4, 3, 110, 0.75),
        ("B", 1, 0, 0, 0.0),
    ]


def test_sales_lift_uses_growth_of_other_categories_as_baseline(rows_of):
    flight_dates = {"start_date": date(2024, 3, 3), "end_date": date(2024, 3, 4)}
    sales = [
        (1, "p1", 100),
        (2, "p2", 200),
        (3, "p2", 300),
        (4, "p1", 180),
        (5, "p1", 999),
    ]
    purchases = [
        make_purchase_at(
            datetime(2024, 3, day), day, amount=amount, product_id=product_id
        )
        for day, product_id, amount in sales
    ]
    campaigns = [campaign("A", **flight_dates), campaign("all year")]
    assert rows_of(
        jobs.campaign_sales_lift, purchases=purchases, campaigns=campaigns
    ) == [("A", 100, 180, 200, 300, 150.0, 30.0, 20.0)]


def test_margin_return_splits_revenue_and_has_null_ratios_for_zero_budget(rows_of):
    purchases = [
        make_purchase(1, "c1", "A", 100),
        make_purchase(2, "c1", "A", 50, product_id="p2"),
        make_purchase(3, "c1", "A", 100, product_id="unknown"),
        make_purchase(4, "c1", "B", 10),
    ]
    assert rows_of(jobs.campaign_margin_return, purchases=purchases) == [
        ("A", 250, 100, 150, 50, 0.05, 1.0),
        ("B", 10, 10, 0, Decimal("2.5"), None, None),
    ]


def test_daily_return_fills_missing_dates_and_stops_at_year_end(rows_of):
    campaigns = [
        campaign("A", start_date=date(2024, 12, 29), end_date=date(2025, 1, 2)),
        campaign("B", budget=0, start_date=date(2024, 12, 31)),
    ]
    purchases = [
        make_purchase_at(datetime(2024, 12, 28, 23, 59), 1, "c1", "A", 999),
        make_purchase_at(datetime(2024, 12, 29), 2, "c1", "A", 100),
        make_purchase_at(datetime(2024, 12, 31, 23, 59), 3, "c1", "A", 150),
        make_purchase_at(datetime(2025, 1, 1), 4, "c1", "A", 999),
    ]
    assert rows_of(
        jobs.campaign_daily_return, purchases=purchases, campaigns=campaigns
    ) == [
        ("A", date(2024, 12, 29), 1, 100, 100, 0.1),
        ("A", date(2024, 12, 30), 0, 0, 100, 0.1),
        ("A", date(2024, 12, 31), 1, 150, 250, 0.25),
        ("B", date(2024, 12, 31), 0, 0, 0, None),
    ]


def test_weekly_lift_week_spans_year_boundary(rows_of):
    purchases = [
        make_purchase_at(datetime(2024, 12, 29, 23, 59), 1, "c1", None, 10),
        make_purchase_at(datetime(2024, 12, 30), 2, "c1", "A", 60),
        make_purchase_at(datetime(2025, 1, 5, 23, 59), 3, "c1", None, 40),
    ]
    assert rows_of(jobs.weekly_lift_trend, purchases=purchases) == [
        (date(2024, 12, 23), 0, 1, None, 10.0, None, None),
        (date(2024, 12, 30), 1, 1, 60.0, 40.0, 50.0, 140.0),
    ]


def test_delivery_is_late_when_lag_is_at_least_two_calendar_days(rows_of):
    received_at = datetime(2024, 12, 1, 23, 59)
    event_times = [
        None,
        *(received_at - timedelta(days=lag) for lag in (-1, 0, 1, 2, 2, 9)),
    ]
    feed = [
        make_delivery(i, make_purchase_at(event_time, i))
        for i, event_time in enumerate(event_times)
    ]
    assert rows_of(jobs.late_arrival_report, purchase_feed=feed) == [
        (date(2024, 12, 1), 7, 1, 1, 3, 2, 1.5, 9)
    ]


def test_price_audit_rounds_unit_price_half_up_before_multiplying(rows_of):
    def make_line_item(number, price, total):
        return make_purchase(
            number, amount=total, quantity=3, discount_pct="0.10", unit_price=price
        )

    purchases = [
        make_line_item(1, "9.05", "27.15"),
        make_line_item(2, "9.04", "27.12"),
        make_line_item(3, "9.05", None),
    ]
    price, total = Decimal("9.05"), Decimal("27.15")
    assert rows_of(jobs.price_audit, purchases=purchases) == [
        (
            "t0002",
            "p1",
            Decimal("9.04"),
            price,
            Decimal("27.12"),
            total,
            Decimal("-0.03"),
        ),
        ("t0003", "p1", price, price, None, total, None),
    ]


def test_spend_includes_anonymous_impressions_and_excludes_holdouts(rows_of):
    impressions = [
        make_impression(1, "c1"),
        make_impression(1, "c1"),
        make_impression(2, "c1", datetime(2025, 1, 1)),
    ]
    impressions += [
        make_impression(3, "c2"),
        make_impression(4, None),
        make_impression(5, "c3", held_out=True),
    ]
    assert rows_of(jobs.campaign_delivery_report, ad_impressions=impressions) == [
        ("A", 4, 1, 2, 1.5, 2, 0.016, 0.0016),
        ("B", 0, 0, 0, None, None, 0.0, None),
    ]


def test_holdout_lift_includes_non_buyers_and_excludes_customers_in_both_groups(
    rows_of,
):
    assignments = [
        ("c1", False),
        ("c2", False),
        ("c3", True),
        ("c4", True),
        ("c5", True),
        ("c5", False),
    ]
    impressions = [
        make_impression(i, customer_id, held_out=held_out)
        for i, (customer_id, held_out) in enumerate(assignments)
    ]
    purchases = [
        make_purchase_at(NOON, 1, "c1", None, 30),
        make_purchase_at(NOON + THIRTY_DAYS, 2, "c2", None, 50),
        make_purchase_at(NOON, 3, "c3", None, 20),
        make_purchase_at(NOON - ONE_MICROSECOND, 4, "c4", None, 999),
        make_purchase_at(NOON, 5, "c5", None, 999),
    ]
    # t is 30 / sqrt(200) with 2 degrees of freedom, so p is 1 - t / sqrt(2 + t * t).
    assert rows_of(
        jobs.holdout_lift_report, ad_impressions=impressions, purchases=purchases
    ) == [("A", 2, 2, 1, 1.0, 0.5, 100.0, 40.0, 10.0, 60.0, 0.06, 0.1679, False)]
