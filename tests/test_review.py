"""Patient timelines and the half-yearly safety report, on made-up patients and against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest

from cohortlens.functions import possible_days, regroup_term
from cohortlens.plans.quality import DATE_COLUMNS
from cohortlens.plans.review import in_order_of_time, patient_timeline, periodic_safety_report
from cohortlens.sources import read_extract, stored_table, tables
from tests.study import write_study

D = dt.date


def test_days_that_text_can_mean(spark):
    expected = {
        "20160229": (D(2016, 2, 29), D(2016, 2, 29)), "2014/3/5": (D(2014, 3, 5), D(2014, 3, 5)),
        "20160299": (D(2016, 2, 1), D(2016, 2, 29)), "20149999": (D(2014, 1, 1), D(2014, 12, 31)),
        "20149912": (D(2014, 1, 1), D(2014, 12, 31)), "19990199": (D(1999, 1, 1), D(1999, 1, 31)),
        "19990909": (D(1999, 9, 9), D(1999, 9, 9)), "20141399": (None, None), "20150229": (None, None),
        "2014-99-01": (None, None), "": (None, None), None: (None, None)}
    rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", *possible_days("t")).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected


@pytest.mark.parametrize("rows_per_task, shuffles", [(500_000, 1), (2, 2)])
def test_timeline_moves_entries_once_unless_a_patient_overfills_a_task(spark, monkeypatch, rows_per_task, shuffles):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", rows_per_task)
    rows = [("1", None, None, "a", "20200105")] * 3 + [("1", "x", 2, "a", "20209999"), (None, None, None, "b", None), (None, None, None, "b", "")]
    timeline = in_order_of_time(spark.createDataFrame(rows, "patid string, detail string, grade int, source string, date_text string"))
    assert timeline._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == shuffles
    assert {(r.patid, r.seq, r.date_text, r.copies) for r in timeline.collect()} == {
        ("1", 1, "20209999", 1), ("1", 2, "20200105", 3), (None, 1, "", 1), (None, 2, None, 1)}


def test_timeline_of_hand_worked_patients(spark, scratch):
    event = {"patid": "0000000001", "com_e_pt_j": "悪心", "aebeg": "20200105"}
    folder = write_study(
        spark, scratch, safety_flags=[{"patid": "1", "fstdate": "20200105", "enddate": None}],
        prior_hormone=[{"patid": "0000000001", "phor2": 7, "phor2fdt": "20199999", "phor2tdt": ""}],
        study_drug_starts=[{"patid": "0000000002", "jetcycle": 3, "jetfdt": "soon"}],
        adverse_events=[event | {"ctcgr": 2}, event, event | {"ctcgr": 2}])
    found = [tuple(r) for r in patient_timeline(spark, folder).orderBy("patid", "seq").collect()]
    one, day = "0000000001", D(2020, 1, 5)
    assert found == [
        (one, 1, D(2019, 1, 1), D(2019, 12, 31), "prior_hormone.phor2fdt", "Oth", None, "20199999", 1),
        (one, 2, day, day, "adverse_events.aebeg", "悪心", 2, "20200105", 2),
        (one, 3, day, day, "adverse_events.aebeg", "悪心", None, "20200105", 1),
        (one, 4, day, day, "safety_flags.fstdate", None, None, "20200105", 1),
        (one, 5, None, None, "prior_hormone.phor2tdt", "Oth", None, "", 1),
        (one, 6, None, None, "safety_flags.enddate", None, None, None, 1),
        ("0000000002", 1, None, None, "study_drug_starts.jetfdt", "3", None, "soon", 1)]
    assert stored_table(spark, folder, "patient_timeline").count() == 7


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_timeline_holds_every_record_in_order(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = patient_timeline(spark, folder).collect()
    copies = Counter()
    for r in rows:
        copies[r.source] += r.copies
    assert copies == {f"{t}.{c}": read_extract(spark, folder, t).count() for t, columns in DATE_COLUMNS for c in columns}
    patients = defaultdict(list)
    for r in sorted(rows, key=lambda r: (str(r.patid), r.seq)):
        patients[r.patid].append(r)
    for mine in patients.values():
        assert [r.seq for r in mine] == list(range(1, len(mine) + 1))
        keys = [[(x is None, x) for x in (r.date_from, r.date_to, r.source, r.detail, r.grade, r.date_text)] for r in mine]
        assert all(_before(a, b) for a, b in zip(keys, keys[1:]))


def _before(a, b):
    """Whether key ``a`` sorts strictly before ``b``, with None last."""
    for (a_none, x), (b_none, y) in zip(a, b):
        if a_none != b_none:
            return b_none
        if x != y:
            return x < y
    return False


def related(patid, term, start, grade=1, **other):
    return {"patid": patid.zfill(10), "com_e_pt_j": term, "aebeg": start, "ctcgr": grade, "aerl": 2, "aeflg": 1} | other


def test_report_of_hand_worked_patients(spark, scratch):
    folder = write_study(
        spark, scratch,
        safety_flags=[{"patid": "1", "saf": 1, "fstdate": "20200101"}, {"patid": "2", "saf": 1, "fstdate": "20200701"},
                      {"patid": "3", "saf": 1, "fstdate": "20209999"}, {"patid": "4", "saf": 0, "fstdate": "20200101"}],
        adverse_events=[related("1", "悪心", "20200630", 3), related("1", "悪心", "20200701"), related("1", "悪心", "20200701"),
                        related("2", "悪心", "20210101", 4), related("1", "悪心", "20200199"), related("3", None, "20200801"),
                        related("4", "悪心", "20200301"), related("2", "悪心", "20210101", aerl=1),
                        related("2", "下痢", "20190301")])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in periodic_safety_report(spark, folder).collect()}
    assert found == {
        (D(2019, 1, 1), "下痢"): (1, 0, 1, 1, 1, 0),
        (D(2020, 1, 1), "悪心"): (1, 1, 1, 1, 1, 1), (D(2020, 7, 1), "悪心"): (2, 0, 1, 3, 1, 2),
        (D(2021, 1, 1), "悪心"): (1, 1, 1, 4, 2, 2), (D(2020, 7, 1), None): (1, 0, 1, 1, 1, 2),
        (None, "悪心"): (1, 0, 1, None, None, None)}


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_report_equals_plain_counting(spark, request, folder):
    folder = request.getfixturevalue(folder)
    flags, events = (pd.read_parquet(f"{folder}/{t}.parquet").assign(patid=lambda t: t.patid.str.zfill(10))
                     for t in ("safety_flags", "adverse_events"))
    members = set(flags[flags.saf == 1].patid)
    events = events[(events.aerl == 2) & (events.aeflg == 1) & events.patid.isin(members)]
    terms = spark.createDataFrame([(t,) for t in events.com_e_pt_j.dropna().unique()], "t string")
    families = {r[0]: r[1] for r in terms.select("t", regroup_term("t")).collect()}

    def period(text):
        digits = text if isinstance(text, str) else ""
        parts = digits.replace("/", "-").split("-") if "-" in digits or "/" in digits else (digits[:4], digits[4:6], digits[6:])
        try:
            day = D(*map(int, parts))
        except ValueError:
            return None
        return D(day.year, 1 if day.month < 7 else 7, 1)

    rows = [(period(r.aebeg), families.get(r.com_e_pt_j), r.patid, r.ctcgr >= 3) for r in events.itertuples()]
    starts = [(p, period(t)) for p, t in zip(flags.patid, flags.fstdate) if p in members]
    expected = {}
    for start, term in {r[:2] for r in rows}:
        here = [r for r in rows if r[:2] == (start, term)]
        so_far = [r for r in rows if start and r[0] and r[0] <= start and r[1] == term]
        totals = (len(so_far), len({r[2] for r in so_far}), len({p for p, s in starts if s and s <= start})) if start else (None,) * 3
        expected[start, term] = (len(here), sum(r[3] for r in here), len({r[2] for r in here}), *totals)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in periodic_safety_report(spark, folder).collect()} == expected


def test_no_records(spark, scratch):
    folder = write_study(spark, scratch)
    assert patient_timeline(spark, folder).count() == periodic_safety_report(spark, folder).count() == 0
