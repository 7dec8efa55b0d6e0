"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from quotemill.cli import QUERIES


@pytest.fixture
def plan_of(spark, data_dir, configure, capsys):
    """Return a function that explains a query with auto-broadcast off to simulate large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        QUERIES[name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "daily_returns",
        "moving_averages",
        "rolling_volatility",
        "yearly_range",
        "max_drawdown",
        "value_at_risk",
        "crossover_backtest",
    ],
)
def test_daily_metrics_read_three_columns_and_shuffle_once(plan_of, name):
    plan = plan_of(name)
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(ticker"]
    assert "ReadSchema: struct<ticker:string,trade_date:date,close:double>" in plan


@pytest.mark.parametrize(
    "name", ["latest_ticks", "realized_volatility", "candle_corrections"]
)
def test_ticks_are_partially_aggregated_before_first_shuffle(plan_of, name):
    assert "partial_" in plan_of(name).rpartition("Exchange")[2]


@pytest.mark.parametrize("name", ["top_daily_movers"])
def test_top_n_applies_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["ticks_asof_benchmark", "basket_performance", "volume_bars"]
)
def test_plans_use_equi_joins_and_avoid_single_partition(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|SinglePartition", plan_of(name))
