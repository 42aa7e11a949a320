"""Releases, imports, distributions, dose intensity and date rules, on hand-worked rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.functions import has_unknown_part
from cohortlens.operators.profile import distributions
from cohortlens.plans.cohorts import dose_intensity_by_group, import_cohort_csv, subject_analysis_table, subject_table_distributions
from cohortlens.plans.pathways import pathway_date_rule_impact, treatment_pathway_links
from cohortlens.plans.release import clean_study_release, released_table, with_outcomes
from cohortlens.sources import STUDY_TABLES, read_extract, read_text_csv
from tests.study import write_study


def test_release_of_hand_worked_rows(spark, scratch):
    nan = float("nan")
    folder = write_study(
        spark, scratch, safety_flags=[{"patid": "12", "saf": 1}],
        dosing=[{"patid": "0000000012", "jetcycle": 1, "jetdosen": nan}] * 3 + [{"patid": "0000000012", "jetcycle": 1}] * 2
        + [{"patid": "12", "jetcycle": 1}] + [{"patid": "7", "jetcycle": 2, "jetdosen": 5.0}] * 2)
    for _ in range(2):   # a second run changes nothing
        manifest = {(r.table_name, r.outcome): (r.rows, r.patients) for r in clean_study_release(spark, folder).collect()}
        assert len(manifest) == 3 * len(STUDY_TABLES)
        assert {k: v for k, v in manifest.items() if v != (0, 0)} == {
            ("safety_flags", "released"): (1, 1), ("dosing", "released"): (3, 1), ("dosing", "repeat"): (4, 2),
            ("dosing", "unknown_patient"): (1, 1)}
        rows = [tuple(r) for r in released_table(spark, folder, "dosing").collect()]
        assert sorted(map(str, rows)) == sorted(map(str, [("0000000012", 1, nan), ("0000000012", 1, None), ("12", 1, None)]))
        assert released_table(spark, folder, "dosing", "repeat").where("patid = '7'").count() == 1


def test_release_moves_rows_once(spark, small_dir):
    """Only to the other rows of their patient, not also for the lookup of patients."""
    table, known = (read_extract(spark, small_dir, name) for name in ("adverse_events", "safety_flags"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = with_outcomes(table, known)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in text and "ENSURE_REQUIREMENTS" not in text


@pytest.mark.parametrize("copies, readings", [(3, 1), (10_002, 2)])
def test_release_reads_moved_rows_again_only_for_many_copies(spark, copies, readings):
    known = spark.createDataFrame([("0000000012",)], "patid string")
    table = spark.createDataFrame([(None, None), (None, None), ("7", ""), ("0000000012", "x")], "patid string, note string").union(
        spark.range(copies).selectExpr("'12'", "CAST(NULL AS string)"))
    marked = with_outcomes(table, known)
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == readings
    assert {tuple(r) for r in marked.groupBy("patid", "note", "outcome").count().collect()} == {
        (None, None, "unknown_patient", 1), (None, None, "repeat", 1), ("7", "", "unknown_patient", 1),
        ("0000000012", "x", "released", 1), ("12", None, "released", 1), ("12", None, "repeat", copies - 1)}
    assert with_outcomes(table.limit(0), known).count() == 0


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_release_accounts_for_every_row(spark, request, folder):
    folder = request.getfixturevalue(folder)
    manifest = clean_study_release(spark, folder).toPandas()
    known = set(pd.read_parquet(f"{folder}/safety_flags.parquet").patid.str.zfill(10))
    for name in STUDY_TABLES:
        table = pd.read_parquet(f"{folder}/{name}.parquet")
        repeat, unknown = table.duplicated(), ~table.patid.str.zfill(10).isin(known)
        found = manifest[manifest.table_name == name].set_index("outcome")
        for outcome, rows in (("repeat", repeat), ("unknown_patient", unknown & ~repeat), ("released", ~unknown & ~repeat)):
            assert tuple(found.loc[outcome, ["rows", "patients"]]) == (rows.sum(), table.patid[rows].str.zfill(10).nunique())


ENTRIES = ["0000012", "12", " 12 ", "\t7", "1,2", 'a"b', '"', "line\nbreak", "cr\r\nlf", "", "NA", "000000000123456", "é", "1e5", "#9"]


def test_import_keeps_every_character(spark, scratch):
    quoted = ['"' + e.replace('"', '""') + '"' for e in ENTRIES]
    with open(f"{scratch}/cohort.csv", "w", newline="", encoding="utf-8") as file:
        file.write("PATID\n" + "\n".join(quoted) + "\n12\n")
    folder = write_study(spark, f"{scratch}/study", safety_flags=[{"patid": "12", "saf": 1}, {"patid": "7", "saf": 0}])
    found = import_cohort_csv(spark, f"{scratch}/cohort.csv", folder).collect()
    assert Counter(r.raw_patid for r in found) == Counter([*ENTRIES, "12"])
    assert all(r.patid == r.raw_patid.rjust(10, "0") for r in found)
    assert sorted(r.raw_patid for r in found if r.in_safety) == ["0000012", "12", "12"]
    assert read_text_csv(spark, f"{scratch}/cohort.csv").dtypes == [("PATID", "string")]


def expected_distribution(values, bins=5, top=4):
    """Rows of one column by plain Python."""
    values = [v for v in values if v is not None and v == v]
    if not values:
        return []
    if isinstance(values[0], str):
        ranked = sorted(Counter(values).items(), key=lambda x: (-x[1], x[0]))[:top]
        return [(i + 1, None, None, v, n, n / len(values)) for i, (v, n) in enumerate(ranked)]
    least, most = min(values), max(values)
    if least == most:
        return [(1, least, most, None, len(values), 1.0)]
    rows = []
    for k in range(bins):
        lo, hi = least + k * (most - least) / bins, most if k == bins - 1 else least + (k + 1) * (most - least) / bins
        n = sum(lo < v <= hi or (k == 0 and v == lo) for v in values)
        rows.append((k + 1, lo, hi, None, n, n / len(values)))
    return rows


def test_distributions(spark, small_dir):
    nan = float("nan")
    columns = {"ties": [0.0, 1.0, 1.0, 2.0, 5.0, nan, None, 0.1], "constant": [3] * 7 + [None], "empty": [None] * 8,
               "few": ["b", "a", "b", "a", "é", "Z", "zz", None], "same": ["x"] * 8, "patid": ["1"] * 8}
    frame = spark.createDataFrame(list(zip(*columns.values())),
                                  "ties double, constant int, empty double, few string, same string, patid string")
    found = [tuple(r) for r in distributions(frame, leave_out=["patid"]).collect()]
    assert sorted(found, key=lambda r: r[:2]) == sorted(
        ((c, *r) for c, v in columns.items() if c != "patid" for r in expected_distribution(v)), key=lambda r: r[:2])
    assert distributions(frame.limit(0)).count() == 0

    table = subject_analysis_table(spark, small_dir)
    values = {c: [r[c] for r in table.collect()] for c in table.columns if c != "patid"}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in subject_table_distributions(spark, small_dir).collect()}
    assert found == {(c, r[0]): r[1:] for c, v in values.items() for r in expected_distribution(v)}


def test_dose_intensity(spark, scratch):
    def patient(patid, dose, first="20200101", last="20200122"):
        return {"patid": patid, "fstdate": first, "enddate": last, "saf": 1}, {"patid": patid.zfill(10), "fstdosen": dose}
    made = [patient("1", 20.0), patient("2", 20.0), patient("3", 25.0), patient("4", 25.0, None), patient("5", None)]
    folder = write_study(
        spark, scratch, safety_flags=[m[0] for m in made], baseline=[m[1] for m in made],
        dosing=[{"patid": p.zfill(10), "jetcycle": c, "jetdosen": 50.0} for p in "12345" for c in (1, 2)],
        body_size=[{"patid": "0000000001", "bsa": 2.0}, {"patid": "0000000002", "bsa": 1.6}, {"patid": "0000000003", "bsa": 0.0}])
    found = {r.grp: tuple(r)[1:] for r in dose_intensity_by_group(spark, folder).collect()}
    # 100 mg over two cycles: 100 % at 2.0 square metres, 125 % at 1.6.
    assert found == {"x<=20": (2, 2, 0, 112.5, 112.5, 100.0, 125.0), "20<x": (2, 0, 2, None, None, None, None),
                     "Overall": (4, 2, 2, 112.5, 112.5, 100.0, 125.0)}


def test_date_rules(spark, scratch, small_dir):
    texts = {"20149901": True, "20140199": True, "2014-99-01": True, "2014/1/99": True, "19990101": False, "1999-1-1": False,
             "20991201": False, "x99": False, "": False}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.p for r in frame.select("t", has_unknown_part("t").alias("p")).collect()} == texts

    keys = {"verno": 1, "patid": "0000000001", "pageno": 1, "recordno": 1}
    folder = write_study(
        spark, scratch, prior_chemo=[keys | {"pchedfdt": "19980101", "pchedtdt": "19990201"}],
        prior_hormone=[keys | {"phor2": 1, "phor2fdt": "20100101", "phor2tdt": ""}],
        study_drug_starts=[keys | {"jetcycle": 1, "jetfdt": "20200101"}])
    found = {(r.source, r.target): tuple(r)[2:] for r in pathway_date_rule_impact(spark, folder).collect()}
    assert found == {("1_Enz", "2_Cabz"): (1, 0, -1), ("1_Dox", "2_Enz"): (0, 1, 1), ("2_Enz", "3_Cabz"): (0, 1, 1)}

    impact = pathway_date_rule_impact(spark, small_dir)
    links = {(r.source, r.target): r.n for r in treatment_pathway_links(spark, small_dir).collect()}
    assert {(r.source, r.target): r.n_substring for r in impact.where("n_substring > 0").collect()} == links
    assert impact.agg(F.sum("diff")).first()[0] > 0 and math.isfinite(len(links))
