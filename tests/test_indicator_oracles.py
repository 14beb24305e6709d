"""Indicator jobs agree with the same definitions written in DuckDB SQL."""

import pytest

from tests.oracle import assert_same
from tickframe.plans import indicators as ind

CASES = [
    (ind.dedup_bars, ind.DEDUP_BARS_SQL),
    (ind.indicator_table, ind.INDICATOR_TABLE_SQL),
    (ind.price_change, ind.PRICE_CHANGE_SQL),
    (ind.daily_return, ind.DAILY_RETURN_SQL),
    (ind.log_return, ind.LOG_RETURN_SQL),
    (ind.volume_ma, ind.VOLUME_MA_SQL),
    (ind.volume_change, ind.VOLUME_CHANGE_SQL),
    (ind.true_range, ind.TRUE_RANGE_SQL),
    (ind.sma, ind.SMA_SQL),
    (ind.rsi, ind.RSI_SQL),
    (ind.average_gain_loss, ind.AVERAGE_GAIN_LOSS_SQL),
    (ind.is_weekday, ind.IS_WEEKDAY_SQL),
    (ind.row_index, ind.ROW_INDEX_SQL),
    (ind.chronological_split, ind.CHRONOLOGICAL_SPLIT_SQL),
    (ind.row_counts, ind.ROW_COUNTS_SQL),
    (ind.distinct_symbols, ind.DISTINCT_SYMBOLS_SQL),
    (ind.symbol_from_path, ind.SYMBOL_FROM_PATH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
