"""Events placed in treatment cycles: the as-of join, hand-worked cycles, and the small study folders.

The patients and events are made up for the tests.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.operators.asof import asof_join
from cohortlens.plans.reactions import adr_onset_by_cycle
from tests.study import write_study

moments = st.one_of(st.none(), st.integers(0, 9))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(st.tuples(st.sampled_from("ab"), moments), max_size=30),
       marks=st.lists(st.tuples(st.sampled_from("ab"), moments, st.integers(0, 5)), max_size=20))
def test_latest_mark_matches_brute_force(spark, events, marks):
    left = spark.createDataFrame([(*e, i) for i, e in enumerate(events)], "k string, at int, i int")
    right = spark.createDataFrame(marks, "k string, since int, v int")
    found = {r.i: r.v for r in asof_join(left, right, ["k"], "at", "since", ["v"]).collect()}
    assert len(found) == len(events)
    for i, (key, at) in enumerate(events):
        before = [(since, v) for k, since, v in marks if k == key and None not in (since, at) and since <= at]
        assert found[i] == (max(before)[1] if before else None)


def event(patid, onset, grade=1, **other):
    return {"patid": patid, "aebeg": onset, "ctcgr": grade, "aerl": 2, "aeflg": 1} | other


def test_hand_worked_cycles(spark, scratch):
    folder = write_study(
        spark, scratch,
        safety_flags=[{"patid": "1", "saf": 1}, {"patid": "2", "saf": 1}, {"patid": "3", "saf": 0}],
        study_drug_starts=[
            {"patid": "0000000001", "jetcycle": 1, "jetfdt": "20200101"},
            {"patid": "0000000001", "jetcycle": 1, "jetfdt": "2020/1/5"},   # the earlier start counts
            {"patid": "0000000001", "jetcycle": 2, "jetfdt": "20200122"},
            {"patid": "0000000001", "jetcycle": 3, "jetfdt": "20200122"},   # the same day: the higher cycle counts
            {"patid": "0000000001", "jetcycle": None, "jetfdt": "20200125"},
            {"patid": "0000000002", "jetcycle": 1, "jetfdt": "20200201"},
            {"patid": "0000000002", "jetcycle": 2, "jetfdt": "20209901"},   # no readable date: never started
            {"patid": "0000000003", "jetcycle": 4, "jetfdt": "20200101"}],
        adverse_events=[
            event("0000000001", "20200101"), event("0000000001", "20200121", 3), event("0000000001", "20200121", 3),
            event("0000000001", "20200122"), event("0000000001", "20200130", None),
            event("0000000001", "20191231", 5),                             # before the first cycle
            event("0000000002", "2020-03-01"), event("0000000002", "20209999"), event("0000000002", None),
            event("0000000002", "20200301", aerl=1), event("0000000002", "20200301", aeflg=0),
            event("0000000003", "20200102")])
    found = sorted(map(tuple, adr_onset_by_cycle(spark, folder).collect()), key=lambda r: r[0] or 0)
    assert found == [
        (None, None, 3, 2, 1, None, None),
        (1, 2, 4, 2, 1, 100.0, 50.0),
        (2, 1, 0, 0, 0, 0.0, 0.0),
        (3, 1, 2, 1, 0, 100.0, 0.0)]


def test_no_events_still_give_the_row_without_a_cycle(spark, scratch):
    assert [tuple(r) for r in adr_onset_by_cycle(spark, write_study(spark, scratch)).collect()] == \
        [(None, None, 0, 0, 0, None, None)]


def readable(text):
    for layout in ("%Y%m%d", "%Y-%m-%d", "%Y/%m/%d"):
        if text and (len(text) == 8) == (layout == "%Y%m%d"):
            date = pd.to_datetime(text, format=layout, errors="coerce")
            if not pd.isna(date):
                return date
    return None


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_study_folders_match_plain_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    starts, flags, events = (pd.read_parquet(f"{folder}/{t}.parquet").astype(object).to_dict("records")
                             for t in ("study_drug_starts", "safety_flags", "adverse_events"))
    members = {r["patid"].zfill(10) for r in flags if r["saf"] == 1}
    cycles = defaultdict(dict)
    for r in starts:
        date, key = readable(r["jetfdt"]), r["patid"].zfill(10)
        if date is not None and not pd.isna(r["jetcycle"]) and key in members:
            cycle = int(r["jetcycle"])
            cycles[key][cycle] = min(date, cycles[key].get(cycle, date))
    rows = defaultdict(lambda: [0, set(), set()])
    for r in events:
        key = r["patid"].zfill(10)
        if key in members and r["aerl"] == 2 and r["aeflg"] == 1:
            onset = readable(r["aebeg"])
            before = [(start, c) for c, start in cycles[key].items() if onset is not None and start <= onset]
            row = rows[max(before)[1] if before else None]
            row[0] += 1
            row[1].add(key)
            if r["ctcgr"] is not None and r["ctcgr"] >= 3:
                row[2].add(key)
    expected = {}
    for cycle in {None} | {c for x in cycles.values() for c in x}:
        treated = sum(cycle in x for x in cycles.values()) if cycle is not None else None
        count, anyone, severe = rows[cycle]
        expected[cycle] = (treated, count, len(anyone), len(severe))
    found = {r.jetcycle: tuple(r)[1:5] for r in adr_onset_by_cycle(spark, folder).collect()}
    assert found == expected
