"""Models on tables that hold nothing to learn from, and sources named like states of the Markov chain."""

from __future__ import annotations

import datetime as dt
from paidtrail.plans import models
from tests.fixtures import leads_df, visits_df


def test_forecast_without_paid_visitors(spark):
    daily = models.daily_paid_visitors(visits_df(spark, [("a", "2024-03-01 10:00", "g", "organic", None)]))
    forecast, quality = models.daily_visitors_forecast(daily, last_day=dt.date(2024, 3, 1))
    rows = forecast.collect()
    assert [r.day for r in rows] == [dt.date(2024, 3, 2 + i) for i in range(14)] and {r.forecast_visitors for r in rows} == {0.0}
    assert quality.first().value is None


def test_propensity_without_closed_leads(spark):
    leads = leads_df(spark, [("a", str(i), 1, "2024-03-01 10:00", None, 1) for i in range(5)])
    scores, quality = models.lead_purchase_propensity(models.lead_features(visits_df(spark, []), leads))
    assert [r.purchase_score for r in scores.collect()] == [0.5] * 5 and quality.first().value is None
