"""Positions, risk and estimated quartiles on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tradelens.operators.outliers import iqr_outliers_approx
from tradelens.operators.portfolio import (calendar_prices, customer_holdings, customer_positions, daily_returns,
                                           portfolio_risk)

MARCH = [dt.date(2024, 3, day) for day in range(1, 8)]


@pytest.fixture
def holdings(spark):
    # A has no price on the second sheet date, B none before the third
    sheet = spark.createDataFrame([(MARCH[0], 10.0, None), (MARCH[2], None, 5.0), (MARCH[4], 12.0, 4.0)],
                                  "date date, A double, B double")
    calendar = spark.createDataFrame([(day,) for day in MARCH], "date date")
    trades = spark.createDataFrame([
        (MARCH[0], 1, "A", "BUY", 10), (MARCH[3], 1, "A", "SELL", 4), (MARCH[6], 1, "A", "BUY", 1),
        (MARCH[1], 1, "B", "BUY", 100), (MARCH[2], 1, "B", "SELL", 5),
        (MARCH[2], 2, "B", "BUY", 3), (MARCH[5], 2, "B", "SELL", 3), (MARCH[0], 3, "B", "BUY", 1),
    ], "timestamp date, customer_id long, stock_ticker string, transaction_type string, quantity long")
    return sheet, customer_holdings(trades, calendar_prices(sheet, calendar))


def test_positions_are_priced_on_the_day_of_each_trade(holdings):
    found = {(r.customer_id, r.stock_ticker): tuple(r)[2:] for r in customer_positions(holdings[1]).collect()}
    assert found == {
        # bought 10 at 10 and 1 at 12, sold 4 at 10; 7 left at 12
        (1, "A"): (3, 7, Decimal(112), Decimal(40), Decimal(84), Decimal(12)),
        # the purchase came before the first price
        (1, "B"): (1, -5, Decimal(0), Decimal(25), Decimal(-20), Decimal(5)),
        (2, "B"): (2, 0, Decimal(15), Decimal(12), Decimal(0), Decimal(-3))}


def test_risk_is_the_loss_of_a_bad_day(holdings):
    sheet, held = holdings
    (row,) = portfolio_risk(customer_positions(held), daily_returns(sheet)).collect()
    assert (row.customer_id, row.position_count, row.exposure, row.net_value) == (1, 2, Decimal(104), Decimal(64))
    # no move on the second date; then 84 * 20% + -20 * -20% = 20.8, so the quantile is 0.05 * 20.8
    assert row.value_at_risk == pytest.approx(-1.04)


def test_estimated_quartiles_stay_near_their_ranks(spark):
    values = [float(v * 7919 % 20011) for v in range(20000)] + [1e6] * 50
    trades = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "average_trade_size double")
    (row,) = iqr_outliers_approx(trades).collect()
    ranked, n = sorted(values), len(values)
    for quartile, share in ((row.q1, 0.25), (row.q3, 0.75)):
        assert abs(ranked.index(quartile) - share * (n - 1)) <= 0.001 * n
    outside = sum(not row.lower_fence <= v <= row.upper_fence for v in values)
    assert (row.n, row.outlier_count, row.outlier_pct) == (n, outside, pytest.approx(100 * outside / n)) and outside == 50


def test_risk_of_many_customers_equals_a_loop(spark, monkeypatch):
    monkeypatch.setattr("tradelens.operators.portfolio.SIMULATED_AT_ONCE", 50)
    rng = random.Random(5)
    moves = {t: [rng.uniform(-0.1, 0.1) for _ in range(23)] for t in "ABCD"}
    held = [(c, t, Decimal(rng.randrange(-900, 900))) for c in range(40) for t in rng.sample("ABCD", 1 + c % 4)]
    got = portfolio_risk(
        spark.createDataFrame(held, "customer_id long, stock_ticker string, market_value decimal(38,4)"),
        spark.createDataFrame(list(moves.items()), "stock_ticker string, moves array<double>")).collect()
    assert len(got) == len({c for c, _, value in held if value})
    for row in got:
        days = sorted(sum(float(value) * moves[t][day] for c, t, value in held if c == row.customer_id)
                      for day in range(23))
        assert row.value_at_risk == pytest.approx(-(days[1] + 0.1 * (days[2] - days[1])))


def test_risk_without_past_days_is_unknown(spark):
    held = spark.createDataFrame([(1, "A", Decimal(5))], "customer_id long, stock_ticker string, market_value decimal(38,4)")
    (row,) = portfolio_risk(held, spark.createDataFrame([("A", [])], "stock_ticker string, moves array<double>")).collect()
    assert (row.position_count, row.value_at_risk) == (1, None)
