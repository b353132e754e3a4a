"""Test attribution against hand-calculated values and a brute-force reference."""

import csv
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from shelflift import jobs
from shelflift.operators import credit_ledger
from shelflift.operators.markov import removal_effects
from shelflift.session import create_literal_df
from tests.support import (
    LARGE_INPUT_CONF,
    add_file,
    index_by_key,
    campaign,
    column,
    customers,
    make_delivery,
    make_purchase,
    collect_rows,
    run_sql,
    session_with,
    write_inputs,
)

TRANSITIONS_SCHEMA = "origin string, target string, moves bigint, successes bigint"


def test_correction_that_removes_a_campaign_reallocates_its_credit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(credit_ledger, "POSTINGS_PER_COMPACTION", 2)
    input_dir = write_inputs(
        tmp_path / "in",
        purchases=[
            make_purchase(1, "c1", "A", 100),
            make_purchase(2, "c1", "B", 60),
            make_purchase(3, None, "A"),
        ],
        customers=customers("c1"),
        campaigns=map(campaign, "AB"),
        purchase_feed=[make_delivery(1, make_purchase(2, "c1", None, 60))],
    )

    def refresh():
        rows = index_by_key(
            jobs.attribution_refresh(spark, input_dir, str(tmp_path / "out")),
            "campaign_id",
        )
        return {
            campaign_id: tuple(row.values())[1:] for campaign_id, row in rows.items()
        }

    assert refresh() == {"A": (110, 110, 50, 100), "B": (60, 0, 30, 0)}
    assert refresh() == {"A": (110, 110, 100, 100), "B": (0, 0, 0, 0)}
    next_batch = [
        make_delivery(2, make_purchase(3, None, "A", 15)),
        make_delivery(3, make_purchase(4, "c1", "B", 8)),
    ]
    add_file(input_dir, "purchase_feed", next_batch)
    assert refresh() == {"A": (110, 115, 100, 50), "B": (0, 8, 0, 4)}


def removal_effects_by_brute_force(input_dir: str) -> dict[str, tuple]:
    """Compute removal effects by re-solving the Markov chain with each campaign removed."""
    sql = """
        SELECT *, ad_exposed AND campaign_id IN (SELECT campaign_id FROM campaigns) AS is_touch
        FROM (SELECT DISTINCT * FROM purchases) SEMI JOIN customers USING (customer_id)
        WHERE transaction_date IS NOT NULL ORDER BY transaction_date, transaction_id"""
    histories = defaultdict(list)
    for row in collect_rows(run_sql(input_dir, sql)):
        histories[row["customer_id"]].append(row)

    start = 0
    success = 1
    failure = 2
    transitions = Counter()
    for history in histories.values():
        if touches := [row for row in history if row["is_touch"]]:
            last_touch_ts = touches[-1]["transaction_date"]
            converted = any(
                not r["ad_exposed"] and r["transaction_date"] > last_touch_ts
                for r in history
            )
            path = [row["campaign_id"] for row in touches]
            transitions.update(
                pairwise([start, *path, success if converted else failure])
            )

    campaigns = sorted({origin for origin, _ in transitions} - {start})
    out_counts = {
        s: sum(n for (o, _), n in transitions.items() if o == s)
        for s in [start, *campaigns]
    }

    def solve_conversion_prob(states):
        matrix = np.array(
            [[transitions[a, b] / out_counts[a] for b in states] for a in states]
        )
        success_probs = [
            transitions[state, success] / out_counts[state] for state in states
        ]
        return np.linalg.solve(np.eye(len(states)) - matrix, success_probs)[0]

    baseline = solve_conversion_prob(list(out_counts))
    effects = {
        c: 1 - solve_conversion_prob([s for s in out_counts if s != c]) / baseline
        for c in campaigns
    }
    return {
        c: (out_counts[c], effects[c], effects[c] / sum(effects.values()))
        for c in campaigns
    }


@pytest.mark.parametrize("inputs", ["awkward", "small"])
def test_markov_attribution_matches_brute_force(request, spark, inputs):
    input_dir = request.getfixturevalue(inputs)
    actual = index_by_key(
        jobs.markov_attribution(session_with(spark, LARGE_INPUT_CONF), input_dir),
        "campaign_id",
    )
    expected = removal_effects_by_brute_force(input_dir)
    assert actual.keys() == expected.keys()
    for campaign_id, row in actual.items():
        assert tuple(row.values())[1:] == pytest.approx(expected[campaign_id], abs=1e-9)


def test_removal_effect_is_zero_for_non_converting_campaign(spark):
    rows = [
        (None, "A", 900, 0),
        (None, "B", 400, 0),
        ("A", "A", 3, 0),
        ("A", "B", 5, 0),
        ("A", None, 897, 300),
        ("B", "A", 2, 0),
        ("B", "C", 1, 0),
        ("B", None, 402, 100),
        ("C", None, 1, 0),
    ]
    transitions_df = create_literal_df(spark, rows, TRANSITIONS_SCHEMA)
    effects = removal_effects(transitions_df).toArrow()
    assert column(effects, "campaign_id", "removal_effect")["C"] == 0


def test_removal_effects_are_null_without_conversions(spark):
    transitions_df = create_literal_df(
        spark, [(None, "A", 2, 0), ("A", None, 2, 0)], TRANSITIONS_SCHEMA
    )
    assert collect_rows(removal_effects(transitions_df)) == [
        {"campaign_id": "A", "touches": 2, "removal_effect": None, "credit_share": None}
    ]


def test_markov_attribution_is_empty_without_purchases(spark, empty):
    assert jobs.markov_attribution(spark, empty).isEmpty()
