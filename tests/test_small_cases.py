"""Hand-worked small cases, each with rows built here, including odd ones.

Every patient, event, term and dose below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import (
    aesi_category,
    canonical_id,
    clean_names,
    dose_group,
    hormone_drug,
    is_grade3,
    parse_date_text,
    reassign_class,
    regroup_term,
)
from cohortlens.functions.text import fmt_fixed
from cohortlens.operators.flow import flow_nodes, index_links, therapy_lines, transition_links
from cohortlens.operators.incidence import SUBTOTAL
from cohortlens.operators.survival import km_curve, life_table, median_times, risk_table
from cohortlens.plans.cohorts import exposure_from_doses
from cohortlens.plans.pathways import episodes_from_feeds
from cohortlens.plans.safety import incidence_table
from cohortlens.plans.summaries import categorical_summary, continuous_summary
from tests.helpers import rows, spark_rows

# Episodes after the feeds are projected: feed 0 study drug, 1 chemotherapy, 2 hormone.
EPISODES = [
    ("P1", 1, "Dox", "20140101", "20140601"), ("P1", 2, "Enz", "20140701", "20141201"),
    ("P1", 0, "Cabz", "20150101", None),
    ("P2", 1, "Dox", "20140201", "20140701"), ("P2", 2, "Enz", "20140801", "20150101"),
    ("P3", 1, "Dox", "20140301", "20140801"), ("P3", 2, "Abi", "20140301", "20141001"),
    ("P3", 0, "Cabz", "20150301", None),
    ("P4", 1, "Dox", "20149999", "20140401"), ("P4", 2, "Oth", "20140501", "20140801"),
    ("P4", 0, "Cabz", "20140901", None), ("P4", 2, "Enz", "20150101", "20150501"),
    ("P4", 2, "Abi", "20150601", "20150901"),
    ("P5", 1, "Dox", "19980101", "19980601"), ("P5", 2, "Abi", "20140101", None), ("P5", 0, "Cabz", "20150101", None),
    ("P6", 1, "Dox", "20140101", "20140501"), ("P6", 2, None, "20140601", "20141001"), ("P6", 0, "Cabz", "20150101", None),
]


def pathway_tables(spark):
    feeds = spark.createDataFrame(EPISODES, "patid string, feed int, drug string, start_text string, end_text string")
    feeds = feeds.withColumns({"verno": F.lit(1), "pageno": F.lit(1), "recordno": F.lit(1)})
    lines = therapy_lines(episodes_from_feeds(feeds))
    links = transition_links(lines)
    nodes = flow_nodes(links)
    return index_links(links, nodes), nodes


def test_pathway_links_and_nodes(spark):
    links, nodes = pathway_tables(spark)
    assert spark_rows(links.select("source", "target", "n", "source_id", "target_id")) == rows([
        ("1_Abi", "3_Cabz", 1, 0, 6), ("1_Dox", "1_Abi", 1, 1, 0), ("1_Dox", "2_Enz", 2, 1, 3),
        ("1_Oth", "2_Cabz", 1, 2, 4), ("2_Enz", "3_Cabz", 1, 3, 6), ("3_Enz", "4_Abi", 1, 5, 7)])
    assert spark_rows(nodes.select("node_id", "display")) == rows([
        (0, "1_Abi (n=1)"), (1, "1_Dox (n=3)"), (2, "1_Oth (n=1)"), (3, "2_Enz (n=1)"), (4, "2_Cabz (n=1)"),
        (5, "3_Enz (n=1)"), (6, "3_Cabz (n=2)"), (7, "4_Abi (n=1)")])
    # A node whose inflow and outflow differ is labelled with its outflow.
    enz = nodes.where(F.col("name") == "2_Enz").first()
    assert (enz.inflow, enz.outflow, enz.total) == (2, 1, 1)


def test_flow_is_balanced_for_inner_nodes(spark):
    links, nodes = pathway_tables(spark)
    total_out = nodes.agg(F.sum("outflow")).first()[0]
    total_in = nodes.agg(F.sum("inflow")).first()[0]
    assert total_out == total_in == links.agg(F.sum("n")).first()[0]


def test_incidence_counts_patients_not_events(spark):
    events = spark.createDataFrame([
        ("P1", 1, 2, 1, "Blood", "Anaemia", 2), ("P1", 1, 2, 1, "Blood", "Anaemia", 3),
        ("P1", 1, 2, 1, "Blood", "Neutropenia", 4), ("P2", 1, 2, 1, "Blood", "Neutropenia", None),
        ("P3", 1, 2, 1, "Gut", "Diarrhoea", 1), ("P4", 1, 1, 1, "Gut", "Diarrhoea", 3),
        ("P4", 1, 2, 0, "Gut", "Nausea", 3), ("P9", 1, 2, 1, "Gut", "Diarrhoea", 5),
    ], "patid string, saf int, aerl int, aeflg int, soc string, term string, ctcgr int")
    population = spark.createDataFrame([(p,) for p in ("P1", "P2", "P3", "P4", "P5")], "patid string")
    kept = (events.where((F.col("aerl") == 2) & (F.col("aeflg") == 1))
            .join(population, "patid", "left_semi").withColumn("g3", is_grade3("ctcgr")))
    table = incidence_table(kept, "soc", "term", population.agg(F.count(F.lit(1))).scalar())
    assert spark_rows(table.select("soc", "term", SUBTOTAL, "n_any", "pct_any", "n_g3", "pct_g3", "row_order")) == rows([
        ("Blood", None, True, 2, 40.0, 1, 20.0, 1), ("Blood", "Neutropenia", False, 2, 40.0, 1, 20.0, 2),
        ("Blood", "Anaemia", False, 1, 20.0, 1, 20.0, 3), ("Gut", None, True, 1, 20.0, 0, 0.0, 4),
        ("Gut", "Diarrhoea", False, 1, 20.0, 0, 0.0, 5)])


def test_term_regrouping_rules(spark):
    df = spark.createDataFrame([("好中球数減少",), ("発熱性好中球減少症",), ("鉄欠乏性貧血",), ("血小板数減少",),
                                ("白血球数減少",), ("下痢",), (None,)], "term string")
    out = df.select("term", regroup_term("term").alias("g"),
                    (reassign_class("term", F.lit("other")) == "血液およびリンパ系障害").alias("moved"))
    assert spark_rows(out) == rows([
        ("好中球数減少", "好中球減少症*", True), ("発熱性好中球減少症", "発熱性好中球減少症", True),
        ("鉄欠乏性貧血", "貧血*", True), ("血小板数減少", "血小板減少症*", True), ("白血球数減少", "白血球減少症*", True),
        ("下痢", "下痢", False), (None, None, False)])


def test_exposure_peak_running_dose(spark):
    doses = spark.createDataFrame([("P1", 1, 25.0), ("P1", 2, 20.0), ("P2", 1, 20.0), ("P2", 2, None),
                                   ("P3", 1, 25.0), ("P3", 2, 20.0), ("P3", 3, -5.0)],
                                  "patid string, jetcycle int, jetdosen double")
    out = exposure_from_doses(doses)
    assert spark_rows(out) == rows([("00000000P1", 2, 45.0), ("00000000P2", 2, None), ("00000000P3", 3, 45.0)])
    skipping = exposure_from_doses(doses, skip_nulls=True).where(F.col("patid") == "00000000P2").first()
    assert skipping.cumdose == 20.0


def test_stratified_summary(spark):
    subjects = spark.createDataFrame([("P1", 15.0, 10.0, 1), ("P2", 20.0, 30.0, None), ("P3", 20.5, 20.0, 1),
                                      ("P4", 25.0, None, None), ("P5", 25.0, 60.0, None), ("P6", None, 99.0, 1)],
                                     "patid string, fstdosen double, ttf double, stop_flag int")
    grouped = subjects.withColumn("trtgrp", dose_group("fstdosen")).where(F.col("trtgrp").isNotNull())
    cont = continuous_summary(grouped, ["ttf"]).select("grp", "subjects", "n", "median", "min", "max")
    assert spark_rows(cont) == rows([("x<=20", 2, 2, 20.0, 10.0, 30.0), ("20<x", 3, 2, 40.0, 20.0, 60.0),
                                     ("Overall", 5, 4, 25.0, 10.0, 60.0)])
    cat = categorical_summary(grouped, ["stop_flag"]).select("grp", "level", "n", "denominator", "pct")
    assert spark_rows(cat) == rows([
        ("x<=20", "1", 1, 1, 100.0), ("20<x", "1", 1, 1, 100.0), ("Overall", "1", 2, 2, 100.0),
        ("x<=20", "Unknown", 1, None, None), ("20<x", "Unknown", 2, None, None), ("Overall", "Unknown", 3, None, None)])


FOLLOWUP = [
    ("mp", 6, 0, 3), ("mp", 6, 1, 1), ("mp", 7, 0, 1), ("mp", 9, 1, 1), ("mp", 10, 0, 1), ("mp", 10, 1, 1),
    ("mp", 11, 1, 1), ("mp", 13, 0, 1), ("mp", 16, 0, 1), ("mp", 17, 1, 1), ("mp", 19, 1, 1), ("mp", 20, 1, 1),
    ("mp", 22, 0, 1), ("mp", 23, 0, 1), ("mp", 25, 1, 1), ("mp", 32, 1, 2), ("mp", 34, 1, 1), ("mp", 35, 1, 1),
    ("half", 1, 0, 1), ("half", 2, 0, 1), ("half", 3, 0, 1), ("half", 4, 0, 1),
]


def followup(spark):
    expanded = [(g, float(t), 1 - c) for g, t, c, k in FOLLOWUP for _ in range(k)]
    return spark.createDataFrame(expanded, "grp string, time double, event int")


def test_kaplan_meier_life_table(spark):
    curve = km_curve(followup(spark), by=["grp"])
    table = life_table(curve).select("grp", "time", "n_risk", "n_event", "surv", "std_err", "lower", "upper")
    expected = [
        ("mp", 6.0, 21, 3, 0.857, 0.0764, 0.720, 1.000), ("mp", 7.0, 17, 1, 0.807, 0.0869, 0.653, 0.996),
        ("mp", 10.0, 15, 1, 0.753, 0.0963, 0.586, 0.968), ("mp", 13.0, 12, 1, 0.690, 0.1068, 0.510, 0.935),
        ("mp", 16.0, 11, 1, 0.627, 0.1141, 0.439, 0.896), ("mp", 22.0, 7, 1, 0.538, 0.1282, 0.337, 0.858),
        ("mp", 23.0, 6, 1, 0.448, 0.1346, 0.249, 0.807), ("half", 1.0, 4, 1, 0.750, 0.2165, 0.426, 1.000),
        ("half", 2.0, 3, 1, 0.500, 0.2500, 0.188, 1.000), ("half", 3.0, 2, 1, 0.250, 0.2165, 0.046, 1.000),
        ("half", 4.0, 1, 1, 0.000, None, None, None)]
    got = sorted((tuple(r) for r in table.collect()), key=lambda r: (r[0], r[1]))
    assert len(got) == len(expected)
    for g, e in zip(got, sorted(expected, key=lambda r: (r[0], r[1]))):
        assert g[:4] == e[:4]
        for a, b in zip(g[4:], e[4:]):
            assert (a is None and b is None) or a == pytest.approx(b, abs=6e-4)


def test_median_survival_and_limits(spark):
    med = median_times(km_curve(followup(spark), by=["grp"]), by=["grp"])
    assert spark_rows(med) == rows([("mp", 23.0, 16.0, None), ("half", 2.5, 1.0, None)])


def test_risk_table(spark):
    mp = followup(spark).where(F.col("grp") == "mp")
    out = risk_table(mp, step=10.0).select("break_time", "n_risk")
    assert spark_rows(out) == rows([(0.0, 21), (10.0, 15), (20.0, 8), (30.0, 4)])


def test_survival_without_censoring_is_share_event_free(spark):
    times = [1.0, 2.0, 2.0, 5.0, 7.0, 7.0, 7.0, 9.0]
    df = spark.createDataFrame([(t, 1) for t in times], "time double, event int")
    for r in km_curve(df).collect():
        assert r.surv == pytest.approx(sum(1 for t in times if t > r.time) / len(times))


def test_scalar_edge_cases(spark):
    df = spark.createDataFrame([("123", 123.0, 1, "20140105", 20.0, 2), ("12345678", None, 2, "2014/1/5", 20.01, 3),
                                (None, None, 3, "20140230", None, None), (None, None, None, "", float("nan"), None)],
                               "s string, d double, code int, text string, dose double, grade int")
    out = df.select(canonical_id("s", 7).alias("a"), canonical_id(F.col("d"), 7).alias("b"),
                    hormone_drug("code").alias("drug"), parse_date_text("text").alias("date"),
                    dose_group("dose").alias("grp"), is_grade3("grade").alias("g3"))
    got = [tuple(r) for r in out.collect()]
    assert [g[0] for g in got] == ["0000123", "12345678", None, None]
    assert [g[2] for g in got] == ["Enz", "Abi", "Oth", None]
    assert [g[3] for g in got] == [dt.date(2014, 1, 5), dt.date(2014, 1, 5), None, None]
    assert [g[4] for g in got] == ["x<=20", "20<x", None, None]
    assert [g[5] for g in got] == [False, True, False, False]


def test_numeric_key_is_cast_through_long(spark):
    from pyspark.sql.types import DoubleType
    df = spark.createDataFrame([(123.0,), (1.0e7,)], "d double")
    out = [r[0] for r in df.select(canonical_id("d", 7, DoubleType())).collect()]
    assert out == ["0000123", "10000000"]


def test_clean_names_snake_case_and_unique(spark):
    df = spark.createDataFrame([(1, 2, 3)], "PATID int, patid int, `max.cyc` int")
    assert clean_names(df).columns == ["patid", "patid_2", "max_cyc"]


def test_first_aesi_category(spark):
    flags = [f"aekbn{i}" for i in range(1, 8)]
    df = spark.createDataFrame([(1, 1, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0), (None, 1, 0, 0, 0, 0, 0)],
                               ", ".join(f"{f} int" for f in flags))
    assert [r[0] for r in df.select(aesi_category()).collect()] == ["好中球減少症", None, "発熱性好中球減少症"]


def test_fixed_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(6.25,), (710.15,), (-2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(fmt_fixed(F.col("x"), 1)).collect()] == ["6.3", "710.2", "-2.5", "NA"]
    assert [r[0] for r in df.select(fmt_fixed(F.col("x"), 0)).collect()] == ["6", "710", "-3", "NA"]
