"""Continuous treatment periods and reasons for stopping, on patients made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.plans.pathways import treatment_periods
from cohortlens.plans.survival import discontinuation_by_cause
from tests.study import write_study

DAY_0 = dt.date(2015, 1, 1)
SCHEMA = "patid string, drug string, start_date date, end_date date"


def day(number):
    return None if number is None else DAY_0 + dt.timedelta(days=number)


def expected_periods(rows, longest_break):
    """Merge the covered days of each patient and drug, one by one."""
    groups = defaultdict(list)
    for patid, drug, start, end in rows:
        if drug is not None and start is not None:
            groups[patid, drug].append((start, 10**6 if end is None else max(start, end)))
    for (patid, drug), spans in groups.items():
        open_spans = sorted(spans)
        while open_spans:
            period = [open_spans.pop(0)]
            while open_spans and open_spans[0][0] <= max(e for _, e in period) + longest_break:
                period.append(open_spans.pop(0))
            start, end = period[0][0], max(e for _, e in period)
            days = None if end == 10**6 else len({d for s, e in period for d in range(s, e + 1)})
            yield patid, drug, day(start), None if days is None else day(end), len(period), days


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from("ab"), st.sampled_from(["Dox", "Abi", None]),
                               st.one_of(st.none(), st.integers(0, 60)), st.one_of(st.none(), st.integers(0, 70))), max_size=25))
def test_periods_match_merging_day_by_day(spark, rows):
    frame = spark.createDataFrame([(p, d, day(s), day(e)) for p, d, s, e in rows], SCHEMA)
    found = [tuple(r) for r in treatment_periods(frame, longest_break=5).collect()]
    assert sorted(found, key=str) == sorted(expected_periods(rows, 5), key=str)


def test_causes_of_stopping(spark, scratch):
    # Day of stopping or censoring, stopped, stopped by an adverse event.
    patients = {"1": (10.0, 1, 1), "2": (10.0, 1, 0), "3": (10.0, 0, 0), "4": (20.0, 1, 1), "5": (30.0, 0, 0),
                "6": (float("nan"), 1, 1), "7": (5.0, None, 0), "8": (40.0, 1, 0)}
    folder = write_study(
        spark, scratch, safety_flags=[{"patid": p, "saf": 1} for p in patients],
        dosing=[{"patid": p.zfill(10), "jetcycle": 1, "jetdosen": 1.0} for p in patients],
        baseline=[{"patid": p.zfill(10), "fstdosen": 20.0, "ttf": t, "stopum": s, "stop_ae": a} for p, (t, s, a) in patients.items()])
    found = sorted(map(tuple, discontinuation_by_cause(spark, folder).collect()), key=lambda r: r[1:3])
    assert [r[1:5] for r in found] == [(10.0, "adverse event", 6, 1), (10.0, "other", 6, 1), (20.0, "adverse event", 3, 1),
                                       (20.0, "other", 3, 0), (40.0, "adverse event", 1, 0), (40.0, "other", 1, 1)]
    assert [r[5] for r in found] == pytest.approx([4 / 6] * 2 + [4 / 9] * 2 + [0] * 2)
    assert [r[6] for r in found] == pytest.approx([1 / 6, 1 / 6, 1 / 6 + 2 / 9, 1 / 6, 1 / 6 + 2 / 9, 1 / 6 + 4 / 9])


def test_shares_add_up_to_one(spark, small_dir):
    totals = defaultdict(float)
    for r in discontinuation_by_cause(spark, small_dir).collect():
        totals[r.trtgrp, r.time] += r.cum_inc + r.on_treatment / 2
    assert len(totals) > 50 and all(total == pytest.approx(1) for total in totals.values())
