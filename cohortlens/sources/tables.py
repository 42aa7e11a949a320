"""The raw study extracts.

A study folder holds one parquet dataset per extract, named after the
extract.  Reading is lazy: later ``select`` and ``filter`` calls are pushed
into the parquet scan by Catalyst, so each job reads only the columns and row
groups it needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The nine extracts of a study folder and the column holding the patient key.
EXTRACTS = (
    "prior_chemo",
    "prior_hormone",
    "study_drug_starts",
    "dosing",
    "safety_flags",
    "baseline",
    "cohort_list",
    "survival",
    "adverse_events",
)

# All tables of a study: the extracts, and the body measurements taken at entry.
STUDY_TABLES = (*EXTRACTS, "body_size")


# Declared schema of each extract, in file column order.  Dates stay text as the
# forms wrote them; patient keys are text (never numbers, which would drop zeros).
EXTRACT_SCHEMAS = {
    "prior_chemo": "verno int, patid string, pageno int, recordno int, pchedfdt string, pchedtdt string",
    "prior_hormone": "verno int, patid string, pageno int, recordno int, phor2 int, phor2fdt string, phor2tdt string",
    "study_drug_starts": "verno int, patid string, pageno int, recordno int, jetcycle int, jetfdt string",
    "dosing": "patid string, jetcycle int, jetdosen double",
    "safety_flags": "patid string, saf int, fstdate string, enddate string",
    "baseline": ("patid string, fstdosen double, fstdosec string, fstdosec2 string, fstdate string, "
                 "enddate string, obsterm double, doses double, dosecyc double, rdi double, prepsa_a double, "
                 "psaeff2_a int, stopum int, stop_ae int, ttf double, os double, os_csr int"),
    "cohort_list": "patid string",
    "survival": "patid string, os_4l_cabz double, censored int",
    "adverse_events": ("patid string, saf int, aerl int, aeflg int, com_e_pt_j string, com_e_soc_j string, "
                       "aebeg string, aebegday double, ctcgr int, jettr4 int, aekbn1 int, aekbn2 int, aekbn3 int, "
                       "aekbn4 int, aekbn5 int, aekbn6 int, aekbn7 int, neutbase double, neutmin double"),
    "body_size": "patid string, bsa double",
}


def extract_columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of an extract's declared schema."""
    return [tuple(part.strip().split(" ")) for part in EXTRACT_SCHEMAS[name].split(",")]


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one extract of the study folder ``data_dir``."""
    return spark.read.parquet(extract_path(data_dir, name))


ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks to spread the rows of ``table`` over, so that a larger study means more tasks and not larger ones.

    Given to ``repartition``, the number also keeps Spark from merging the parts
    by their compressed size, which says little about the memory they take.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / ROWS_PER_TASK))


def most_of_a_patient(table: DataFrame) -> int:
    """How many rows of ``table`` the patient with most of them has; only counts are shuffled."""
    return table.groupBy("patid").count().agg(F.max("count")).first()[0] or 0


def parts_by_patient(table: DataFrame) -> DataFrame:
    """``table`` with each patient's rows in one part of bounded size, as long as no patient alone overfills one.

    If one does, the table stays as it is, and each step spreads its rows as it needs to.
    """
    return table.repartition(tasks_for(table), "patid") if most_of_a_patient(table) <= ROWS_PER_TASK else table


def extracts_state(spark: SparkSession, data_dir: str, names: Sequence[str] = EXTRACTS) -> tuple[int, int, int]:
    """A fingerprint of the extracts' files: number, bytes, and a checksum of names, sizes and times.

    It changes when any file is added, removed or written again.  Files are
    listed, not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([extract_path(data_dir, name) for name in names]).select("path", "length", "modificationTime"))
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64(*files.columns))).first())


def read_extract_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of an extract with a header, using the declared schema.

    Empty fields and ``NA`` are NULL.  A declared schema keeps patient keys as
    text; schema inference would turn ``0000012`` into 12.
    """
    return (spark.read.schema(EXTRACT_SCHEMAS[name]).option("header", True).option("nullValue", "NA")
            .option("emptyValue", None).csv(path))


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header without changing any value: every column is text, kept character by character.

    Fields may be quoted and then hold commas, line breaks and doubled quotes.
    White space and leading zeros stay, and an empty field is empty text.  A
    field may span lines, so each file is read by one task; give large data as
    several files.
    """
    return spark.read.options(header=True, inferSchema=False, multiLine=True, lineSep="\n", quote='"', escape='"',
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="\u0000",
                              emptyValue="").csv(path)
