"""Properties of the incidence and survival tables that hold for any data.

Severe counts never exceed any-grade counts, which never exceed the
population; a class row lies between its largest term and the sum of its
terms; repeating events or changing the partitioning changes nothing; a
survival curve never rises.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from cohortlens.plans import safety, survival
from cohortlens.plans.cohorts import safety_ids


def _rows(df):
    return sorted(tuple(r) for r in df.fillna("~", subset=["soc", "term"]).collect())


def test_counts_are_nested_and_classes_bounded_by_terms(spark, odd_dir):
    table = safety.ae_incidence_all(spark, odd_dir).collect()
    population = safety_ids(spark, odd_dir).count()
    terms = defaultdict(list)
    for r in table:
        assert 0 <= r.n_g3 <= r.n_any <= population
        if not r.is_subtotal:
            terms[r.soc].append(r.n_any)
    for r in table:
        if r.is_subtotal:
            assert max(terms[r.soc]) <= r.n_any <= sum(terms[r.soc])


def test_repeated_events_and_partitioning_change_nothing(spark, odd_dir):
    events = safety.population_events(spark, odd_dir, "all")
    size = F.lit(safety_ids(spark, odd_dir).count())
    base = safety.incidence_table(events, "com_e_soc_j", "com_e_pt_j", size)
    doubled = events.unionByName(events.sample(fraction=0.5, seed=7)).repartition(13, "com_e_pt_j")
    again = safety.incidence_table(doubled, "com_e_soc_j", "com_e_pt_j", size)
    single = safety.incidence_table(events.coalesce(1), "com_e_soc_j", "com_e_pt_j", size)
    assert _rows(again) == _rows(base) == _rows(single)


def test_survival_never_rises_overall_or_per_group(spark, odd_dir):
    overall = sorted((r.time, r.surv) for r in survival.kaplan_meier_curve(spark, odd_dir).collect())
    assert all(b[1] <= a[1] + 1e-12 for a, b in zip(overall, overall[1:]))
    assert all(0.0 <= s <= 1.0 for _, s in overall)
    groups = defaultdict(list)
    for r in survival.kaplan_meier_by_dose_group(spark, odd_dir).collect():
        groups[r.trtgrp].append((r.time, r.surv))
    for curve in groups.values():
        curve.sort()
        assert all(b[1] <= a[1] + 1e-12 for a, b in zip(curve, curve[1:]))
