"""SQL fragments shared by the reference SQL of the jobs.

The reference SQL states each job's result in plain SQL over the raw
extracts (registered as views under their own names, DuckDB dialect).  It is
used to test the Spark jobs, not to run them.
"""

from __future__ import annotations


def canonical(col: str) -> str:
    """Canonical patient key: zero-padded to 10 characters, never truncated."""
    return f"(CASE WHEN length({col}) >= 10 THEN {col} ELSE lpad({col}, 10, '0') END)"


def parse_date(col: str) -> str:
    """yyyymmdd or yyyy-m-d (- or /) text to DATE, else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}[-/][0-9]{{1,2}}[-/][0-9]{{1,2}}') "
            f"THEN CAST(try_strptime(replace({col}, '/', '-'), '%Y-%m-%d') AS DATE) END)")


def dose_group(col: str) -> str:
    return f"(CASE WHEN {col} <= 20 THEN 'x<=20' WHEN {col} > 20 THEN '20<x' END)"


def fixed(col: str, digits: int) -> str:
    """Fixed-point text rounding half away from zero on the shortest decimal form; NULL as NA."""
    return (f"coalesce(CAST(CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,12)), {digits}) "
            f"AS DECIMAL(38,{digits})) AS VARCHAR), 'NA')")


FEEDS = """
feeds AS (
  SELECT patid, verno, pageno, recordno, 0 AS feed, 'Cabz' AS drug, jetfdt AS start_text,
         CAST(NULL AS VARCHAR) AS end_text
  FROM study_drug_starts WHERE jetcycle = 1
  UNION ALL
  SELECT patid, verno, pageno, recordno, 1, 'Dox', pchedfdt, pchedtdt FROM prior_chemo
  UNION ALL
  SELECT patid, verno, pageno, recordno, 2,
         CASE WHEN phor2 = 1 THEN 'Enz' WHEN phor2 = 2 THEN 'Abi' WHEN phor2 IS NOT NULL THEN 'Oth' END,
         phor2fdt, phor2tdt FROM prior_hormone
)"""

EPISODES = FEEDS + f""",
episodes AS (
  SELECT patid, verno, pageno, recordno, feed, drug, start_text, end_text,
         {parse_date('start_text')} AS start_date, {parse_date('end_text')} AS end_date
  FROM feeds
  WHERE start_text IS NOT NULL AND NOT contains(start_text, '99')
    AND (feed = 0 OR (end_text IS NOT NULL AND NOT contains(end_text, '99')))
)"""

LINE_ORDER = ("start_date ASC NULLS LAST, feed ASC NULLS LAST, recordno ASC NULLS LAST, pageno ASC NULLS LAST, "
              "verno ASC NULLS LAST, drug ASC NULLS LAST, end_date ASC NULLS LAST, start_text ASC NULLS LAST, "
              "end_text ASC NULLS LAST")


def lines_over(source: str, name: str = "lines") -> str:
    """CTE ``name``: therapy lines over the episode CTE ``source``."""
    return f""",
{name}_ranked AS (
  SELECT *, CASE WHEN start_date IS NOT NULL THEN
              rank() OVER (PARTITION BY patid ORDER BY start_date ASC NULLS LAST) END AS line
  FROM {source}
),
{name}_labelled AS (SELECT *, CAST(line AS VARCHAR) || '_' || drug AS label FROM {name}_ranked),
{name} AS (
  SELECT *, lead(label) OVER w AS next_label, lead(start_date) OVER w AS next_start
  FROM {name}_labelled
  WINDOW w AS (PARTITION BY patid ORDER BY {LINE_ORDER})
)"""


LINES = EPISODES + lines_over("episodes")

LINKED = """
linked AS (
  SELECT * FROM lines WHERE drug <> 'Cabz' AND label IS NOT NULL AND next_label IS NOT NULL
)"""

COLOUR = ("CASE drug WHEN 'Abi' THEN 'rgb(62,144,208)' WHEN 'Enz' THEN 'rgb(190,0,107)' "
          "WHEN 'Dox' THEN 'rgb(0,165,144)' WHEN 'Cabz' THEN 'rgb(71,103,40)' ELSE 'rgb(153,153,153)' END")


def nodes_over(links: str, by: str = "") -> str:
    """CTE ``nodes`` over a link CTE with columns (by..., source, target, n)."""
    part = f"PARTITION BY {by}" if by else ""
    keys = f"{by}, " if by else ""
    join = " AND ".join([f"f.{b.strip()} IS NOT DISTINCT FROM w.{b.strip()}" for b in by.split(",") if b.strip()]
                        + ["f.name = w.name"])
    return f""",
ends AS (
  SELECT {keys}0 AS side, source AS name, source, target, n FROM {links}
  UNION ALL
  SELECT {keys}1 AS side, target AS name, source, target, n FROM {links}
),
firsts AS (
  SELECT * FROM (
    SELECT {keys}name, side, source, target,
           row_number() OVER (PARTITION BY {keys}name ORDER BY side, source, target) AS rn
    FROM ends) WHERE rn = 1
),
flows AS (
  SELECT {keys}name, CAST(sum(CASE WHEN side = 0 THEN n END) AS BIGINT) AS outflow,
         CAST(sum(CASE WHEN side = 1 THEN n END) AS BIGINT) AS inflow
  FROM ends GROUP BY ALL
),
nodes_base AS (
  SELECT f.*, w.outflow, w.inflow, TRY_CAST(split_part(f.name, '_', 1) AS BIGINT) AS line,
         regexp_extract(f.name, '^[^_]*_(.*)$', 1) AS drug
  FROM firsts f JOIN flows w ON {join}
),
nodes AS (
  SELECT {keys}CAST(row_number() OVER ({part} ORDER BY line ASC NULLS LAST, side, source, target) - 1 AS BIGINT)
           AS node_id,
         name, line, drug, inflow, outflow, coalesce(outflow, inflow) AS total,
         name || ' (n=' || CAST(coalesce(outflow, inflow) AS VARCHAR) || ')' AS display,
         {COLOUR} AS colour
  FROM nodes_base
)"""


def cohort_keys() -> str:
    return f"SELECT DISTINCT {canonical('patid')} AS patid FROM cohort_list"


def safety_keys() -> str:
    return f"SELECT DISTINCT {canonical('patid')} AS patid FROM safety_flags WHERE saf = 1"


def cohort_population() -> str:
    """CTEs ``safety``, ``cohort_pop``: the safety population and the analysis cohort within it."""
    return f"""
safety AS ({safety_keys()}),
cohort_pop AS (SELECT patid FROM safety WHERE patid IN ({cohort_keys()}))"""


EXPOSURE = f"""
dosed AS (
  SELECT {canonical('patid')} AS patid, jetcycle, jetdosen,
         sum(jetdosen) OVER (PARTITION BY {canonical('patid')} ORDER BY jetcycle ASC NULLS LAST,
                             jetdosen ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM dosing
),
doses AS (
  SELECT patid, max(jetcycle) AS max_cyc,
         CASE WHEN count(jetdosen) = count(*) THEN max(run) END AS cumdose
  FROM dosed GROUP BY patid
),
exposure AS (
  SELECT d.patid, CAST(d.max_cyc AS INTEGER) AS max_cyc,
         CAST({parse_date('s.enddate')} - {parse_date('s.fstdate')} AS BIGINT) AS max_dur,
         CAST(d.cumdose AS DOUBLE) AS cumdose
  FROM doses d JOIN safety_flags s ON {canonical('s.patid')} = d.patid
)"""

ADR_STOP = f"""
adr AS (
  SELECT DISTINCT {canonical('patid')} AS patid, 1 AS adr_stop FROM adverse_events
  WHERE saf = 1 AND aerl = 2 AND aeflg = 1 AND jettr4 = -1
)"""

BASELINE_COLUMNS = ("fstdosen", "fstdosec", "fstdosec2", "fstdate", "enddate", "obsterm", "doses", "dosecyc",
                    "rdi", "prepsa_a", "psaeff2_a", "stopum", "stop_ae", "ttf")

SUBJECT = cohort_population() + "," + EXPOSURE + "," + ADR_STOP + f""",
subject AS (
  SELECT {canonical('b.patid')} AS patid, {", ".join("b." + c for c in BASELINE_COLUMNS)},
         e.max_cyc, e.max_dur, e.cumdose, {dose_group('b.fstdosen')} AS trtgrp, a.adr_stop
  FROM baseline b
  JOIN exposure e ON e.patid = {canonical('b.patid')}
  LEFT JOIN adr a ON a.patid = {canonical('b.patid')}
  WHERE {canonical('b.patid')} IN (SELECT patid FROM cohort_pop)
)"""


def numeric_profile(source: str, column: str, table: str | None = None, kinds: bool = False) -> str:
    """One profile row of a numeric column of ``source``."""
    v = f"CAST({column} AS DOUBLE)"
    head = (f"'{table}' AS table_name, " if table else "") + f"'{column}' AS variable"
    kind = ", 'number' AS kind" if kinds else ""
    rows = ", count(*) AS rows" if table else ""
    qs = ", ".join(f"quantile_cont({v}, {q}) AS p{int(q * 100)}" for q in (0.0, 0.25, 0.5, 0.75, 1.0))
    text = (", CAST(NULL AS BIGINT) AS min_len, CAST(NULL AS BIGINT) AS max_len, CAST(NULL AS BIGINT) AS n_empty, "
            "CAST(NULL AS BIGINT) AS n_whitespace, CAST(NULL AS BIGINT) AS n_unique") if kinds else ""
    return (f"SELECT {head}{kind}{rows}, count(*) - count({column}) AS n_missing, "
            f"count({column}) / count(*) AS complete_rate, avg({v}) AS mean, stddev_samp({v}) AS sd, {qs}{text} "
            f"FROM {source}")


def text_profile(source: str, column: str, table: str | None = None) -> str:
    """One profile row of a text column of ``source``."""
    head = (f"'{table}' AS table_name, " if table else "") + f"'{column}' AS variable"
    rows = ", count(*) AS rows" if table else ""
    nums = ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in ("mean", "sd", "p0", "p25", "p50", "p75", "p100"))
    return (f"SELECT {head}, 'text' AS kind{rows}, count(*) - count({column}) AS n_missing, "
            f"count({column}) / count(*) AS complete_rate, {nums}, "
            f"min(length({column})) AS min_len, max(length({column})) AS max_len, "
            f"count(*) FILTER (WHERE length({column}) = 0) AS n_empty, "
            f"count(*) FILTER (WHERE length({column}) > 0 AND regexp_full_match({column}, '\\s+')) AS n_whitespace, "
            f"count(DISTINCT {column}) AS n_unique FROM {source}")


def _aesi_sql() -> str:
    from cohortlens.functions.codes import AESI_CATEGORIES, AESI_FLAGS
    return "CASE " + " ".join(f"WHEN {f} = 1 THEN '{c}'" for f, c in zip(AESI_FLAGS, AESI_CATEGORIES)) + " END"


def _regroup_sql(term: str) -> str:
    from cohortlens.functions.codes import TERM_FAMILIES
    parts = []
    for label, mode, words in TERM_FAMILIES:
        if mode == "exact":
            cond = f"{term} IN ({', '.join(repr(w) for w in words)})"
        else:
            cond = " OR ".join(f"contains({term}, '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE {term} END"


def _reassign_sql(term: str, soc: str) -> str:
    from cohortlens.functions.codes import BLOOD_CLASS, BLOOD_CLASS_WORDS
    cond = " OR ".join(f"contains({term}, '{w}')" for w in BLOOD_CLASS_WORDS)
    return f"CASE WHEN {cond} THEN '{BLOOD_CLASS}' ELSE {soc} END"


AESI_CASE = _aesi_sql()
AESI_COUNT = " + ".join(f"coalesce(CAST(aekbn{i} = 1 AS INTEGER), 0)" for i in range(1, 8))
REGROUP_CASE = _regroup_sql("com_e_pt_j")
REASSIGN_CASE = _reassign_sql("com_e_pt_j", "com_e_soc_j")

REACTIONS = f"""
related AS (
  SELECT {canonical('patid')} AS patid, saf, com_e_pt_j, com_e_soc_j, ctcgr, coalesce(ctcgr >= 3, false) AS g3,
         {AESI_CASE} AS aesi, {REGROUP_CASE} AS term_grouped, {REASSIGN_CASE} AS soc_grouped, aebegday, aebeg, jettr4
  FROM adverse_events WHERE aerl = 2 AND aeflg = 1
),
reactions AS (
  SELECT 'all' AS population, * FROM related WHERE patid IN (SELECT patid FROM safety)
  UNION ALL
  SELECT 'cohort' AS population, * FROM related WHERE patid IN (SELECT patid FROM cohort_pop) AND saf = 1
)"""


def incidence_sql(population: str, soc: str, term: str, denominator: str, row_order: bool = True) -> str:
    """Body (after the CTEs) of a class/term incidence table over ``reactions``."""
    order = (""", CAST(row_number() OVER (ORDER BY class_n DESC NULLS LAST, soc ASC NULLS LAST, is_subtotal DESC,
                                   n_any DESC, term ASC NULLS LAST) AS BIGINT) AS row_order""" if row_order else "")
    return f""",
cells AS (
  SELECT soc, term, patid, max(CAST(g3 AS INTEGER)) AS g3, GROUPING(term) = 1 AS is_subtotal
  FROM (SELECT {soc} AS soc, {term} AS term, patid, g3 FROM reactions WHERE population = '{population}')
  GROUP BY GROUPING SETS ((soc, term, patid), (soc, patid))
),
counts AS (
  SELECT soc, term, is_subtotal, count(*) AS n_any, CAST(sum(g3) AS BIGINT) AS n_g3 FROM cells GROUP BY ALL
),
ranked AS (
  SELECT *, max(CASE WHEN is_subtotal THEN n_any END) OVER (PARTITION BY soc) AS class_n FROM counts
)
SELECT soc, term, is_subtotal, n_any, CAST(n_any AS DOUBLE) * 100.0 / ({denominator}) AS pct_any,
       n_g3, CAST(n_g3 AS DOUBLE) * 100.0 / ({denominator}) AS pct_g3{order}
FROM ranked"""


def aesi_sql(population: str, denominator: str) -> str:
    return f"""
SELECT aesi, count(*) AS n_any, CAST(count(*) AS DOUBLE) * 100.0 / ({denominator}) AS pct_any,
       CAST(sum(g3) AS BIGINT) AS n_g3, CAST(sum(g3) AS DOUBLE) * 100.0 / ({denominator}) AS pct_g3,
       CAST(row_number() OVER (ORDER BY count(*) DESC, aesi) AS BIGINT) AS row_order
FROM (SELECT aesi, patid, max(CAST(g3 AS INTEGER)) AS g3 FROM reactions
      WHERE population = '{population}' AND aesi IS NOT NULL GROUP BY ALL)
GROUP BY aesi"""
