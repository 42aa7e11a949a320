"""Study codes: drug labels, dose groups, severity and adverse-event coding.

Every rule here is a plain column expression, so it runs inside Spark's
generated code.  The Japanese term lists are the study's own coding and must
stay exactly as written: matching is exact text, with no trimming, width or
case folding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Hormone-therapy drug codes of the prior-therapy form: 1 enzalutamide, 2 abiraterone.
HORMONE_DRUGS = {1: "Enz", 2: "Abi"}
OTHER_DRUG = "Oth"
CHEMO_DRUG = "Dox"
STUDY_DRUG = "Cabz"


def hormone_drug(code: Column | str) -> Column:
    """Decode the hormone drug code: 1 Enz, 2 Abi, any other value Oth, NULL stays NULL."""
    c = _c(code)
    expr = None
    for value, label in HORMONE_DRUGS.items():
        expr = F.when(c == value, F.lit(label)) if expr is None else expr.when(c == value, F.lit(label))
    return expr.when(c.isNotNull(), F.lit(OTHER_DRUG))


# First-dose groups: right-closed bins (-inf, 20] and (20, inf) in mg/m2.
DOSE_GROUP_CUT = 20.0
LOW_DOSE_GROUP = "x<=20"
HIGH_DOSE_GROUP = "20<x"
DOSE_GROUPS = (LOW_DOSE_GROUP, HIGH_DOSE_GROUP)


def dose_group(dose: Column | str, cut: float = DOSE_GROUP_CUT) -> Column:
    """'x<=20' for doses up to and including the cut, '20<x' above; NULL and NaN give NULL."""
    d = _c(dose)
    valid = d.isNotNull() & ~F.isnan(d)
    return F.when(valid & (d <= cut), F.lit(LOW_DOSE_GROUP)).when(valid & (d > cut), F.lit(HIGH_DOSE_GROUP))


def is_grade3(grade: Column | str, threshold: int = 3) -> Column:
    """Severity grade at or above the threshold; a missing grade counts as False, never NULL."""
    return F.coalesce(_c(grade) >= threshold, F.lit(False))


# Adverse events of special interest, in flag order aekbn1 .. aekbn7:
# neutropenia, febrile neutropenia, renal failure, serious infection,
# anaemia, diarrhoea, neuropathy.
AESI_CATEGORIES = (
    "好中球減少症",
    "発熱性好中球減少症",
    "腎不全",
    "重篤な感染症",
    "貧血",
    "下痢",
    "ニューロパチー",
)
AESI_FLAGS = tuple(f"aekbn{i}" for i in range(1, 8))


def aesi_category(flags: Sequence[str] = AESI_FLAGS, categories: Sequence[str] = AESI_CATEGORIES) -> Column:
    """The category of the first flag equal to 1; NULL flags count as not set; NULL if none is set."""
    expr = None
    for flag, label in zip(flags, categories, strict=True):
        cond = F.col(flag) == 1
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def aesi_flag_count(flags: Sequence[str] = AESI_FLAGS) -> Column:
    """How many of the special-interest flags equal 1."""
    total = None
    for flag in flags:
        one = F.coalesce((F.col(flag) == 1).cast("int"), F.lit(0))
        total = one if total is None else total + one
    return total


# Preferred-term families merged into one starred term, first rule wins.
# Neutropenia matches the listed terms exactly; the other families match any
# term containing one of the listed words.
NEUTROPENIA_TERMS = ("好中球減少症", "無顆粒球症", "好中球数減少")
TERM_FAMILIES = (
    ("好中球減少症*", "exact", NEUTROPENIA_TERMS),
    ("血小板減少症*", "contains", ("血小板減少症", "血小板数減少")),
    ("白血球減少症*", "contains", ("白血球減少症", "白血球数減少")),
    ("貧血*", "contains", ("貧血", "ヘモグロビン減少")),
)
# Organ class the four families move to, and the words that move a term there
# (matched anywhere in the original term, so febrile neutropenia moves too).
BLOOD_CLASS = "血液およびリンパ系障害"
BLOOD_CLASS_WORDS = (
    "好中球減少症",
    "無顆粒球症",
    "好中球数減少",
    "血小板減少症",
    "血小板数減少",
    "白血球減少症",
    "白血球数減少",
    "貧血",
    "ヘモグロビン減少",
)


def _contains_any(c: Column, words: Sequence[str]) -> Column:
    cond = None
    for w in words:
        cond = c.contains(w) if cond is None else (cond | c.contains(w))
    return F.coalesce(cond, F.lit(False))


def regroup_term(term: Column | str, families=TERM_FAMILIES) -> Column:
    """Merge synonymous preferred terms into their starred family; other terms pass through."""
    t = _c(term)
    expr = None
    for label, mode, words in families:
        if mode == "exact":
            cond = F.coalesce(t.isin(list(words)), F.lit(False))
        else:
            cond = _contains_any(t, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(t)


def reassign_class(term: Column | str, soc: Column | str, words: Sequence[str] = BLOOD_CLASS_WORDS,
                   target: str = BLOOD_CLASS) -> Column:
    """Move terms containing any of ``words`` to the target organ class; others keep theirs."""
    return F.when(_contains_any(_c(term), words), F.lit(target)).otherwise(_c(soc))
