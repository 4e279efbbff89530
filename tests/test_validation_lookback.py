"""The validation job groups only the period and its look-back months; its
group findings equal those computed over the whole history."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import analytics as A
from ledgerlens.plans import validation as P
from ledgerlens.session import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_findings_equal_whole_history(spark, folder):
    from conftest import data_root

    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        pytest.skip("no tables")
    fact = read_table(spark, d, "txn_fact")
    start, end = P.PERIOD
    period = P.Period(fact, read_table(spark, d, "account_rules"), start, end)

    metrics = A.period_metrics(fact)
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    in_period = (F.col("month") >= F.trunc(lo, "month")) & (F.col("month") <= hi)
    whole = {
        "MOM_COUNT_SPIKE_CHECK": A.check_count_spike(A.compare_periods(metrics)),
        "MOM_AMOUNT_SWING": A.check_amount_swing(A.compare_periods(metrics)),
        "YOY_AMOUNT_SWING": A.check_year_over_year(metrics),
        "ABNORMAL_GROWTH": A.check_abnormal_growth(metrics),
        "VOLATILITY": A.check_volatility(metrics),
        "TREND": A.check_trend(metrics),
    }
    for rule_id, df in whole.items():
        expected = Counter(
            " ".join("-" if v is None else str(v) for v in r)
            for r in df.filter(in_period).select(*A.DIMS, "month").collect()
        )
        got = Counter(
            " ".join(r["issue_msg"].split(" ")[: len(A.DIMS) + 1]) for r in P.CHECKS[rule_id](period).select("issue_msg").collect()
        )
        assert got == expected, rule_id

