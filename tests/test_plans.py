"""Physical-plan checks: jobs stay in the JVM and never window data in a single task."""

import contextlib
import io
import re

import pytest

from opsanalytics.plans import inventory, timeseries


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def build(job, spark, base):
    if job is timeseries.rolling_vaccination_rate:
        from opsanalytics.sources.tables import Tables
        t = Tables(spark, base)
        return job(t.daily_cases, t.daily_vaccinations)
    return job(spark, base)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(inventory.current_stock_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(material)]" in text
    assert "value_unrestricted" not in text.split("ReadSchema:")[1].splitlines()[0]
