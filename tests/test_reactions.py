"""Terms that occur together and outcomes by dose group, on hand-worked patients made up for the tests."""

from __future__ import annotations

import math

import pytest

from cohortlens.functions.codes import AESI_CATEGORIES
from cohortlens.plans.reactions import adr_term_pairs, safety_comparison_by_dose_group, treatment_after_severe_reaction
from tests.study import write_study


def event(patid, term, **other):
    return {"patid": patid.zfill(10), "com_e_pt_j": term, "saf": 1, "aerl": 2, "aeflg": 1, "ctcgr": 1} | other


def test_pairs_of_terms(spark, scratch):
    folder = write_study(
        spark, scratch, safety_flags=[{"patid": p, "saf": int(p != "6")} for p in "123456"],
        adverse_events=[event("1", "下痢"), event("1", "悪心"), event("1", "悪心"), event("1", "血小板数減少"),
                        event("2", "悪心"), event("2", "下痢"), event("3", "下痢"), event("3", None),
                        event("4", "悪心", aerl=1), event("4", "下痢"), event("6", "下痢"), event("6", "悪心"),
                        # Both belong to one family, so they are no pair.
                        event("5", "好中球減少症"), event("5", "好中球数減少")])
    found = {(r.term_a, r.term_b): tuple(r)[2:] for r in adr_term_pairs(spark, folder).collect()}
    assert found == {("下痢", "悪心"): (4, 2, 2, 8 / 5, 2 / (8 / 5)),
                     ("下痢", "血小板減少症*"): (4, 1, 1, 4 / 5, 1 / (4 / 5)),
                     ("悪心", "血小板減少症*"): (2, 1, 1, 2 / 5, 1 / (2 / 5))}
    assert adr_term_pairs(spark, write_study(spark, f"{scratch}/none")).count() == 0


def test_dose_groups_compared(spark, scratch):
    patients = {"1": 20.0, "2": 15.0, "3": 25.0, "4": 25.0, "5": 25.0, "6": None, "7": 25.0}
    folder = write_study(
        spark, scratch, safety_flags=[{"patid": p, "saf": 1} for p in patients],
        cohort_list=[{"patid": p} for p in patients if p != "7"],
        baseline=[{"patid": p.zfill(10), "fstdosen": dose} for p, dose in patients.items()],
        dosing=[{"patid": p.zfill(10), "jetcycle": 1, "jetdosen": 30.0} for p in patients],
        adverse_events=[event("1", "下痢", ctcgr=3, aekbn6=1), event("1", "下痢", ctcgr=3, aekbn6=1), event("2", "悪心"),
                        event("3", "悪心", jettr4=-1), event("4", "悪心", saf=0), event("6", "悪心"), event("7", "悪心")])
    found = {r.outcome: tuple(r)[1:] for r in safety_comparison_by_dose_group(spark, folder).collect()}
    assert set(found) == {"any", "g3", *AESI_CATEGORIES, "no category", "stopped"}
    margin = 1.959964 * math.sqrt((100 / 3) * (200 / 3) / 3)
    assert found["any"] == pytest.approx((2, 1, 100, 100 / 3, -200 / 3, -200 / 3 - margin, -200 / 3 + margin))
    assert found["g3"][:2] == found["下痢"][:2] == (1, 0)
    assert found["no category"][:2] == (1, 1)
    assert found["stopped"][:4] == pytest.approx((0, 1, 0, 100 / 3))
    assert found["腎不全"] == (0, 0, 0, 0, 0, 0, 0)


def test_an_empty_dose_group_has_no_percentages(spark, scratch):
    folder = write_study(
        spark, scratch, safety_flags=[{"patid": "1", "saf": 1}], cohort_list=[{"patid": "1"}],
        baseline=[{"patid": "0000000001", "fstdosen": 25.0}], dosing=[{"patid": "0000000001", "jetcycle": 1, "jetdosen": 1.0}])
    rows = safety_comparison_by_dose_group(spark, folder).collect()
    assert len(rows) == 11 and all(tuple(r)[1:] == (0, 0, None, 0, None, None, None) for r in rows)


def test_treatment_after_severe_reactions(spark, scratch):
    def start(patid, cycle, date):
        return {"patid": patid.zfill(10), "jetcycle": cycle, "jetfdt": date}
    folder = write_study(
        spark, scratch, safety_flags=[{"patid": "1", "saf": 1}, {"patid": "2", "saf": 1}, {"patid": "3", "saf": 0}],
        study_drug_starts=[start("1", 1, "20200101"), start("1", 2, "20200129"), start("1", 3, "20200219"),
                           start("2", 1, "20200101"), start("2", 2, None), start("3", 1, "20200101")],
        dosing=[{"patid": p.zfill(10), "jetcycle": c, "jetdosen": d} for p, c, d in
                [("1", 1, 40.0), ("1", 1, -40.0), ("1", 2, 30.0), ("1", 3, 30.0), ("2", 1, 40.0), ("2", 2, None)]],
        adverse_events=[
            event("1", "下痢", ctcgr=3, aebeg="20200105"), event("1", "下痢", ctcgr=4, aebeg="20200106"),
            event("1", "悪心", ctcgr=3, aebeg="20200105"), event("1", "悪心", ctcgr=2, aebeg="20200130"),
            event("1", "悪心", ctcgr=3, aebeg="20200125"),    # 24 days into cycle 1
            event("2", None, ctcgr=5, aebeg="20200121"), event("3", "下痢", ctcgr=3, aebeg="20200102")])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in treatment_after_severe_reaction(spark, folder).collect()}
    assert found == {
        ("term", "下痢"): (1, 1, 100.0, 1, 1, 7.0), ("term", "悪心"): (1, 1, 100.0, 1, 1, 7.0),
        ("term", None): (1, 1, 100.0, 0, 0, None), ("any", None): (2, 2, 100.0, 1, 1, 7.0),
        ("none", None): (2, 1, 50.0, 1, 0, 0.0)}
    found = treatment_after_severe_reaction(spark, write_study(spark, f"{scratch}/none")).collect()
    assert sorted(map(tuple, found)) == [("any", None, 0, 0, None, 0, 0, None), ("none", None, 0, 0, None, 0, 0, None)]
