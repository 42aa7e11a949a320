"""Lines of therapy against a brute-force sort per patient.

Rows, links and counts must be the same, including exact copies of an episode, several
episodes on one day, undated episodes, episodes without a drug and one patient
far larger than the others.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.operators.flow import TIE_BREAKS, counted_therapy_lines, therapy_lines, transition_links

SCHEMA = ("patid string, verno int, pageno int, recordno int, feed int, drug string, start_text string, "
          "end_text string, start_date date, end_date date")
OUT = ("patid", "feed", "drug", "recordno", "start_date", "end_date", "line", "label", "next_label", "next_start")


def episode(patid, day, feed=1, drug="Dox", recordno=1, end=None):
    start = None if day is None else dt.date(2015, 1, 1) + dt.timedelta(days=day)
    end_date = None if end is None else dt.date(2015, 1, 1) + dt.timedelta(days=end)
    return (patid, 1, 1, recordno, feed, drug, None if start is None else start.strftime("%Y%m%d"),
            None if end_date is None else end_date.strftime("%Y%m%d"), start, end_date)


def brute_force(rows):
    """Sort each patient's rows (date, then tie-breaks, NULL last), rank dates, link to the next row."""
    cols = SCHEMA.replace(",", "").split()[0::2]
    out = []
    for pid in {r[0] for r in rows}:
        mine = [dict(zip(cols, r)) for r in rows if r[0] == pid]
        order = ["start_date", *[c for c in TIE_BREAKS if c in cols]]
        mine.sort(key=lambda e: tuple((e[c] is None, e[c]) for c in order))
        for e in mine:
            d = e["start_date"]
            e["line"] = None if d is None else 1 + sum(1 for o in mine if o["start_date"] is not None and o["start_date"] < d)
            e["label"] = None if e["line"] is None or e["drug"] is None else f"{e['line']}_{e['drug']}"
        for i, e in enumerate(mine):
            nxt = mine[i + 1] if i + 1 < len(mine) else None
            e["next_start"] = None if nxt is None else nxt["start_date"]
            e["next_label"] = None if nxt is None else nxt["label"]
            out.append(tuple(e[c] for c in OUT))
    return Counter(out)


def rows_of(df):
    return Counter(tuple(r) for r in df.select(*OUT).collect())


def odd_episodes():
    rows = []
    # A patient far larger than the rest: 40 exact copies of one episode, three episodes on one
    # day in every feed, undated episodes, an episode without a drug, and many days.
    rows += [episode("hot", 0, feed=1, drug="Dox")] * 40
    rows += [episode("hot", 0, feed=0, drug="Cabz"), episode("hot", 0, feed=2, drug="Abi", recordno=2)]
    rows += [episode("hot", d, feed=2, drug=["Enz", "Abi", "Oth"][d % 3], recordno=d, end=d + 5) for d in range(1, 30)]
    rows += [episode("hot", 7, feed=2, drug=None, recordno=99)] * 3
    rows += [episode("hot", None, feed=1, drug="Dox", recordno=5)] * 2
    rows += [episode("hot", None, feed=2, drug="Abi", recordno=6)]
    # Ordinary patients, one with only an undated episode and one with a single episode.
    rows += [episode("p2", 3, feed=1, drug="Dox"), episode("p2", 3, feed=2, drug="Enz"), episode("p2", 10, feed=0,
                                                                                                 drug="Cabz")]
    rows += [episode("p3", None, feed=2, drug="Abi")]
    rows += [episode("p4", 1, feed=0, drug="Cabz")]
    return rows


def test_lines_match_brute_force(spark):
    rows = odd_episodes()
    assert rows_of(therapy_lines(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_counted_lines_give_the_same_links(spark):
    df = spark.createDataFrame(odd_episodes(), SCHEMA)
    plain = Counter(tuple(r) for r in transition_links(therapy_lines(df)).collect())
    counted = counted_therapy_lines(df)
    assert counted.agg(F.sum("copies")).first()[0] == len(odd_episodes())
    assert Counter(tuple(r) for r in transition_links(counted).collect()) == plain


def test_episodes_move_without_sort_keys(spark):
    plan = counted_therapy_lines(spark.createDataFrame(odd_episodes(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    gathered = re.findall(r"partial_collect_list\((.*)", plan)
    assert gathered and not any("isnull" in x for x in gathered)


def test_no_task_sees_a_whole_patient_of_rows(spark):
    plan = counted_therapy_lines(spark.createDataFrame(odd_episodes(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    # Copies are collapsed map-side and episodes gathered by patient and day; the exchange by
    # patient alone carries days.
    assert "partial_count(1)" in plan
    assert re.search(r"Exchange hashpartitioning\(patid#\d+, start_date#\d+, ", plan)
    assert len(re.findall(r"Exchange hashpartitioning\(patid#\d+, \d+\)", plan)) == 1
    assert "Join" not in plan


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 4)),
                               st.integers(0, 2), st.sampled_from(["Dox", "Abi", None]), st.integers(1, 3),
                               st.integers(1, 3)), min_size=1, max_size=40))
def test_random_episodes_match_brute_force(spark, spec):
    rows = []
    for pid, day, feed, drug, recordno, copies in spec:
        rows += [episode(pid, day, feed=feed, drug=drug, recordno=recordno)] * copies
    df = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(therapy_lines(df)) == brute_force(rows)
