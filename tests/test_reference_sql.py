"""Each query's Spark result equals its reference SQL run by DuckDB on the same tables.

Runs on the smallest scale folder and on the folder of odd rows (nulls,
repeated rows and repeated keys), when present. Where the reference SQL sorts
its result, the rows must come in the same order.
"""

from __future__ import annotations

import os
import re

import pytest

from compare import assert_same, duck_views
from tradelens.plans import analytics as A
from tradelens.plans import kpis as K
from tradelens.plans import market as MK
from tradelens.plans import marts as M
from tradelens.plans import pipeline as PL
from tradelens.plans import portfolio as PF
from tradelens.plans import preparation as P
from tradelens.plans import querylog as QL
from tradelens.plans import questions as Q
from tradelens.streaming import closed_hours as CH
from tradelens.streaming import live_volume as LV

CASES = [
    ("ingest_trades", P.ingest_trades_job, P.INGEST_TRADES_SQL),
    ("unpivot_prices", P.unpivot_prices_job, P.UNPIVOT_PRICES_SQL),
    ("clean_daily_prices", P.clean_daily_prices_job, P.CLEAN_DAILY_PRICES_SQL),
    ("estimate_price", P.estimate_price_job, P.ESTIMATE_PRICE_SQL),
    ("estimate_then_ffill", P.estimate_then_ffill_job, P.ESTIMATE_THEN_FFILL_SQL),
    ("imputation_audit", P.imputation_audit_job, P.IMPUTATION_AUDIT_SQL),
    ("iqr_fences", P.iqr_fences_job, P.IQR_FENCES_SQL),
    ("iqr_outliers_by_ticker", P.iqr_outliers_by_ticker_job, P.IQR_OUTLIERS_BY_TICKER_SQL),
    ("zscore_outliers", P.zscore_outliers_job, P.ZSCORE_OUTLIERS_SQL),
    ("log_transform", P.log_transform_job, P.LOG_TRANSFORM_SQL),
    ("winsorize", P.winsorize_job, P.WINSORIZE_SQL),
    ("integrate_wide", P.integrate_wide_job, P.INTEGRATE_WIDE_SQL),
    ("integrate_trades", PL.integrate_trades_job, P.INTEGRATE_TRADES_SQL),
    ("conform_schema", P.conform_schema_job, P.CONFORM_SCHEMA_SQL),
    ("drop_incomplete_rows", P.drop_incomplete_rows_job, P.DROP_INCOMPLETE_ROWS_SQL),
    ("filter_trades", P.filter_trades_job, P.FILTER_TRADES_SQL),
    ("filter_options", P.filter_options_job, P.FILTER_OPTIONS_SQL),
    ("null_profile", P.null_profile_job, P.NULL_PROFILE_SQL),
    ("value_counts", P.value_counts_job, P.VALUE_COUNTS_SQL),
    ("describe_columns", P.describe_columns_job, P.DESCRIBE_COLUMNS_SQL),
    ("skew_profile", P.skew_profile_job, P.SKEW_PROFILE_SQL),
    ("histogram", P.histogram_job, P.HISTOGRAM_SQL),
    ("duplicate_keys", P.duplicate_keys_job, P.DUPLICATE_KEYS_SQL),
    ("orphan_keys", P.orphan_keys_job, P.ORPHAN_KEYS_SQL),
    ("negative_values", P.negative_values_job, P.NEGATIVE_VALUES_SQL),
    ("calendar_check", P.calendar_check_job, P.CALENDAR_CHECK_SQL),
    ("quality_report", P.quality_report_job, P.QUALITY_REPORT_SQL),
    ("ticker_price_stats", P.ticker_price_stats_job, P.TICKER_PRICE_STATS_SQL),
    ("account_baselines", P.account_baselines_job, P.ACCOUNT_BASELINES_SQL),
    ("volume_by_ticker", A.volume_by_ticker_job, A.VOLUME_BY_TICKER_SQL),
    ("avg_log_price_by_sector", A.avg_log_price_by_sector_job, A.AVG_LOG_PRICE_BY_SECTOR_SQL),
    ("weekend_buy_sell", A.weekend_buy_sell_job, A.WEEKEND_BUY_SELL_SQL),
    ("active_customers", A.active_customers_job, A.ACTIVE_CUSTOMERS_SQL),
    ("amount_by_weekday", A.amount_by_weekday_job, A.AMOUNT_BY_WEEKDAY_SQL),
    ("top5_tickers", A.top5_tickers_job, A.TOP5_TICKERS_SQL),
    ("avg_amount_by_account", A.avg_amount_by_account_job, A.AVG_AMOUNT_BY_ACCOUNT_SQL),
    ("holiday_counts", A.holiday_counts_job, A.HOLIDAY_COUNTS_SQL),
    ("weekend_sector_volume", A.weekend_sector_volume_job, A.WEEKEND_SECTOR_VOLUME_SQL),
    ("tier_buy_sell_amount", A.tier_buy_sell_amount_job, A.TIER_BUY_SELL_AMOUNT_SQL),
    ("avg_price_by_sector", A.avg_price_by_sector_job, A.AVG_PRICE_BY_SECTOR_SQL),
    ("amount_by_weekday_filled", A.amount_by_weekday_filled_job, A.AMOUNT_BY_WEEKDAY_FILLED_SQL),
    ("mart_ticker_volume", M.mart_ticker_volume_job, M.MART_TICKER_VOLUME_SQL),
    ("mart_sector_trend", M.mart_sector_trend_job, M.MART_SECTOR_TREND_SQL),
    ("mart_buy_sell", M.mart_buy_sell_job, M.MART_BUY_SELL_SQL),
    ("mart_weekday", M.mart_weekday_job, M.MART_WEEKDAY_SQL),
    ("mart_customer_distribution", M.mart_customer_distribution_job, M.MART_CUSTOMER_DISTRIBUTION_SQL),
    ("mart_top_customers", M.mart_top_customers_job, M.MART_TOP_CUSTOMERS_SQL),
    ("mart_sector_comparison", M.mart_sector_comparison_job, M.MART_SECTOR_COMPARISON_SQL),
    ("mart_holiday", M.mart_holiday_job, M.MART_HOLIDAY_SQL),
    ("mart_sector_time_raw", M.mart_sector_time_raw_job, M.MART_SECTOR_TIME_RAW_SQL),
    ("mart_liquidity_time", M.mart_liquidity_time_job, M.MART_LIQUIDITY_TIME_SQL),
    ("mart_peak_portfolio", M.mart_peak_portfolio_job, M.MART_PEAK_PORTFOLIO_SQL),
    ("mart_customer_counts", M.mart_customer_counts_job, M.MART_CUSTOMER_COUNTS_SQL),
    ("mart_side_summary", M.mart_side_summary_job, M.MART_SIDE_SUMMARY_SQL),
    ("mart_sector_portfolio", M.mart_sector_portfolio_job, M.MART_SECTOR_PORTFOLIO_SQL),
    ("kpi_tickers", K.kpi_tickers_job, K.KPI_TICKERS_SQL),
    ("kpi_sector_prices", K.kpi_sector_prices_job, K.KPI_SECTOR_PRICES_SQL),
    ("kpi_side_share", K.kpi_side_share_job, K.KPI_SIDE_SHARE_SQL),
    ("kpi_customers", K.kpi_customers_job, K.KPI_CUSTOMERS_SQL),
    ("kpi_most_active", K.kpi_most_active_job, K.KPI_MOST_ACTIVE_SQL),
    ("kpi_top_by_account", K.kpi_top_by_account_job, K.KPI_TOP_BY_ACCOUNT_SQL),
    ("kpi_holiday", K.kpi_holiday_job, K.KPI_HOLIDAY_SQL),
    ("q_sector_last_month", Q.q_sector_last_month_job, Q.Q_SECTOR_LAST_MONTH_SQL),
    ("q_top_customers", Q.q_top_customers_job, Q.Q_TOP_CUSTOMERS_SQL),
    ("q_retail_trade_size", Q.q_retail_trade_size_job, Q.Q_RETAIL_TRADE_SIZE_SQL),
    ("q_weekend_count", Q.q_weekend_count_job, Q.Q_WEEKEND_COUNT_SQL),
    ("q_most_liquid_sector", Q.q_most_liquid_sector_job, Q.Q_MOST_LIQUID_SECTOR_SQL),
    ("q_customer_trades", Q.q_customer_trades_job, Q.Q_CUSTOMER_TRADES_SQL),
    ("q_buy_sell_amount", Q.q_buy_sell_amount_job, Q.Q_BUY_SELL_AMOUNT_SQL),
    ("q_busiest_day", Q.q_busiest_day_job, Q.Q_BUSIEST_DAY_SQL),
    ("q_high_tier_tickers", Q.q_high_tier_tickers_job, Q.Q_HIGH_TIER_TICKERS_SQL),
    ("q_count_by_account", Q.q_count_by_account_job, Q.Q_COUNT_BY_ACCOUNT_SQL),
    ("q_top_ticker", Q.q_top_ticker_job, Q.Q_TOP_TICKER_SQL),
    ("q_holiday_share", Q.q_holiday_share_job, Q.Q_HOLIDAY_SHARE_SQL),
    ("q_sector_price", Q.q_sector_price_job, Q.Q_SECTOR_PRICE_SQL),
    ("q_unique_customers", Q.q_unique_customers_job, Q.Q_UNIQUE_CUSTOMERS_SQL),
    ("q_amount_by_side", Q.q_amount_by_side_job, Q.Q_AMOUNT_BY_SIDE_SQL),
    ("query_log_flatten", QL.query_log_flatten_job, QL.QUERY_LOG_FLATTEN_SQL),
    ("query_log_summary", QL.query_log_summary_job, QL.QUERY_LOG_SUMMARY_SQL),
    ("split_stream_holdout", PL.split_stream_holdout_job, PL.SPLIT_STREAM_HOLDOUT_SQL),
    ("build_codebook", PL.build_codebook_job, PL.BUILD_CODEBOOK_SQL),
    ("encode_batch_table", PL.encode_batch_table_job, PL.ENCODE_BATCH_TABLE_SQL),
    ("consume_trade_stream", PL.consume_trade_stream_job, PL.CONSUME_TRADE_STREAM_SQL),
    ("decode_final_table", PL.decode_final_table_job, PL.DECODE_FINAL_TABLE_SQL),
    ("label_encode_first_seen", PL.label_encode_first_seen_job, PL.LABEL_ENCODE_FIRST_SEEN_SQL),
    ("encode_passthrough", PL.encode_passthrough_job, PL.ENCODE_PASSTHROUGH_SQL),
    ("parse_trade_messages", PL.parse_trade_messages_job, PL.PARSE_TRADE_MESSAGES_SQL),
    ("save_codebook", PL.save_codebook_job, PL.SAVE_CODEBOOK_SQL),
    ("skew_by_ticker", P.skew_by_ticker_job, P.SKEW_BY_TICKER_SQL),
    ("clean_trades", PF.clean_trades_job, PF.CLEAN_TRADES_SQL),
    ("customer_positions", PF.customer_positions_job, PF.CUSTOMER_POSITIONS_SQL),
    ("portfolio_risk", PF.portfolio_risk_job, PF.PORTFOLIO_RISK_SQL),
    ("unusual_trades", PF.unusual_trades_job, PF.UNUSUAL_TRADES_SQL),
    ("live_trade_volume", LV.live_trade_volume_job, LV.LIVE_TRADE_VOLUME_SQL),
    ("closed_hour_volume", CH.closed_hour_volume_job, CH.CLOSED_HOUR_VOLUME_SQL),
    ("stream_price_check", MK.stream_price_check_job, MK.STREAM_PRICE_CHECK_SQL),
    ("stale_priced_trades", MK.stale_priced_trades_job, MK.STALE_PRICED_TRADES_SQL),
    ("live_positions", MK.live_positions_job, MK.LIVE_POSITIONS_SQL),
    ("trading_sessions", MK.trading_sessions_job, MK.TRADING_SESSIONS_SQL),
    ("trade_subtotals", MK.trade_subtotals_job, MK.TRADE_SUBTOTALS_SQL),
    ("ticker_volatility", MK.ticker_volatility_job, MK.TICKER_VOLATILITY_SQL),
    ("report_changes", MK.report_changes_job, MK.REPORT_CHANGES_SQL),
    ("realized_gains", MK.realized_gains_job, MK.REALIZED_GAINS_SQL),
]

FOLDERS = ["sf0.001", "odd"]
# Sorted by an id that repeats, so equal ids may come in any order.
TIED = {"consume_trade_stream"}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no data folder {request.param}")
    return path, duck_views(path)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, job, sql):
    path, con = folder
    sorts = name not in TIED and re.search(r"ORDER BY[^()]*$", sql) is not None
    rows = assert_same(job(spark, path), con, sql, ordered=sorts)
    assert rows >= 0
