"""The revenue forecast uses the whole history and is close on days it has not seen."""

import datetime as dt

from soukflow.operators.forecast import daily_revenue_forecast

START = dt.date(2024, 1, 1)


def test_forecast_of_held_out_days(spark):
    revenue = [(START + dt.timedelta(days=d), "vendor_a", 1000.0 + 10 * d) for d in range(140)]
    history = [*revenue[:126], (START, "vendor_quiet", 50.0)]
    found = daily_revenue_forecast(spark.createDataFrame(history, "order_date date, vendor string, gross_ngn double"))
    rows = {(r.vendor, r.forecast_date): r.forecast_ngn for r in found.collect()}
    assert len(rows) == 28
    for day, vendor, actual in revenue[126:]:
        assert abs(rows[vendor, day] - actual) < 0.05 * actual
