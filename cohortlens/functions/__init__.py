"""Column expressions shared by the analysis jobs."""

from cohortlens.functions.keys import canonical_id
from cohortlens.functions.dates import (
    contains_sentinel,
    date_text_outcome,
    half_year,
    has_unknown_part,
    parse_date_text,
    possible_days,
)
from cohortlens.functions.codes import (
    AESI_CATEGORIES,
    BLOOD_CLASS,
    aesi_category,
    aesi_flag_count,
    dose_group,
    hormone_drug,
    is_grade3,
    reassign_class,
    regroup_term,
)
from cohortlens.functions.names import clean_names, snake_case, unique_names
from cohortlens.functions.text import fmt_fixed, paste_label

__all__ = [
    "AESI_CATEGORIES",
    "BLOOD_CLASS",
    "aesi_category",
    "aesi_flag_count",
    "canonical_id",
    "clean_names",
    "contains_sentinel",
    "date_text_outcome",
    "dose_group",
    "fmt_fixed",
    "half_year",
    "has_unknown_part",
    "hormone_drug",
    "is_grade3",
    "parse_date_text",
    "paste_label",
    "possible_days",
    "reassign_class",
    "regroup_term",
    "snake_case",
    "unique_names",
]
