"""Test that physical plans avoid operators that do not scale to large inputs."""

import re

import pytest

from shelflift import jobs
from shelflift.schemas import CAMPAIGNS, CUSTOMERS, PURCHASES
from tests.support import LARGE_INPUT_CONF, session_with


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        jobs.active_campaigns,
        jobs.campaign_sales_lift,
        jobs.roas_cube,
        jobs.segment_aov_lift,
    ],
)
def test_large_input_plans_have_no_broadcast_cartesian_or_python_operators(
    spark, small, capsys, job
):
    plan = get_query_plan(job(session_with(spark, LARGE_INPUT_CONF), small), capsys)
    assert not re.search("Broadcast|Cartesian|Python", plan)
