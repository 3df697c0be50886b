"""NGN conversion against a gappy rate series, and the rate-series jobs against DuckDB."""

import datetime as dt

import duckdb
import pandas as pd

from soukflow.operators import fx
from soukflow.sources.tables import read_table


def test_as_of_conversion(spark):
    rates = spark.createDataFrame(
        [(dt.date(2023, 1, 27), 900.0), (dt.date(2023, 1, 28), 927.0), (dt.date(2023, 2, 1), 950.0)],
        "rate_date date, usd_ngn double",
    )
    rows = spark.createDataFrame(
        [
            ("a", dt.date(2023, 1, 30), "USD", 2.0),
            ("b", dt.date(2023, 1, 1), "USD", 2.0),
            ("c", dt.date(2024, 6, 1), "USD", 1.0),
            ("d", dt.date(2023, 1, 30), "NGN", 7.0),
            ("e", dt.date(2023, 1, 30), "usd", 7.0),
            ("f", dt.date(2023, 1, 30), None, 7.0),
            ("undated", None, "USD", 7.0),
        ],
        "id string, event_date date, currency string, amount double",
    )
    out = {r.id: r for r in fx.convert(rows, rates).collect()}
    assert (out["a"].amount_ngn, out["a"].rate_date) == (1854.0, dt.date(2023, 1, 28))
    assert out["b"].amount_ngn is None and out["b"].rate_date is None
    assert out["undated"].amount_ngn is None and out["undated"].rate_date is None
    assert out["c"].amount_ngn == 950.0
    assert (out["d"].amount_ngn, out["d"].rate_date) == (7.0, None)
    assert out["e"].amount_ngn is None and out["f"].amount_ngn is None


def _duck(spark, tables_dir, sql, df):
    con = duckdb.connect()
    con.register("fx_rates", read_table(spark, tables_dir, "fx_rates").toPandas())
    want = con.sql(sql).df()
    got = df.toPandas()
    key = list(got.columns)
    got = got.sort_values(key[0]).reset_index(drop=True)
    want = want[key].sort_values(key[0]).reset_index(drop=True)
    for c in key:
        if "date" in c or c in ("day", "gap_start", "gap_end"):
            got[c] = pd.to_datetime(got[c])
            want[c] = pd.to_datetime(want[c])
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_rate_gaps_match_reference_sql(spark, tables_dir):
    rates = read_table(spark, tables_dir, "fx_rates")
    _duck(spark, tables_dir, fx.RATE_GAPS_SQL, fx.rate_gaps(rates))


def test_daily_filled_matches_reference_sql(spark, tables_dir):
    rates = read_table(spark, tables_dir, "fx_rates")
    _duck(spark, tables_dir, fx.RATE_DAILY_FILLED_SQL, fx.rate_daily_filled(rates))
