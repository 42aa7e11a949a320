"""Treatment pathways as a flow diagram.

A patient's episodes are numbered into lines of therapy by start date; each
episode is linked to the next one in time; counting (source, target) pairs
over patients gives the links of a flow diagram, and the distinct labels at
either end give its nodes.

Patient-level work never puts one patient in one task: episodes are ordered
within patient-days, and only each patient's distinct start dates are scanned
per patient.  Exact copies travel as a count.  Link counting aggregates
map-side, so only the small link table crosses the network again; node
numbering runs on that link table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.replicate import replicate

# Order of episodes within a patient: start date (NULL last), then the feed
# priority (0 study drug, 1 chemotherapy, 2 hormone therapy) and the record
# keys; drug and raw texts only make ties between distinct rows deterministic.
TIE_BREAKS = ("feed", "recordno", "pageno", "verno", "drug", "end_date", "start_text", "end_text")

# Node colours of the flow diagram, by drug.
DRUG_COLOURS = {
    "Abi": "rgb(62,144,208)",
    "Enz": "rgb(190,0,107)",
    "Dox": "rgb(0,165,144)",
    "Cabz": "rgb(71,103,40)",
}
FALLBACK_COLOUR = "rgb(153,153,153)"


WEIGHT = "copies"


def counted_therapy_lines(episodes: DataFrame, id_col: str = "patid", date_col: str = "start_date",
                          drug_col: str = "drug", tie_breaks: Sequence[str] = TIE_BREAKS) -> DataFrame:
    """``therapy_lines`` with exact copies counted in a ``copies`` column instead of repeated.

    Each distinct episode gives one row for its last copy, linked to the next
    distinct episode, and - when it has ``c > 1`` copies - one row of weight
    ``c - 1`` for the copies that link to their own twin (same label, same
    start).  Repeating every row ``copies`` times gives ``therapy_lines``.

    No task sees a whole patient's rows: copies are collapsed map-side, the
    distinct episodes of a patient-day are ordered in one array, and only these
    days - bounded by the calendar, not by the row count - are scanned per
    patient for line numbers and the next day's first episode.
    """
    cols = episodes.columns
    rest = [c for c in cols if c not in (id_col, date_col)]
    ties = [c for c in tie_breaks if c in rest]
    counted = episodes.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    def sortable(x: F.Column) -> F.Column:
        """NULL last: each tie-break sorts behind a flag that says whether it is NULL."""
        return F.struct(*[F.struct(x[c].isNull(), x[c]).alias(f"_o{i}") for i, c in enumerate(ties)], x.alias("_e"))

    # Sort keys repeat most of an episode, so they are made only where a day's episodes have come together.
    episodes_of_day = F.collect_list(F.struct(*rest, "_copies"))
    days = counted.groupBy(id_col, date_col).agg(
        F.transform(F.array_sort(F.transform(episodes_of_day, sortable)), lambda x: x["_e"]).alias("_day"),
        F.sum("_copies").alias("_day_rows"))
    by_day = Window.partitionBy(id_col).orderBy(F.col(date_col).asc_nulls_last())
    before = F.coalesce(F.sum("_day_rows").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    scanned = days.select(
        id_col, date_col, "_day", F.when(F.col(date_col).isNotNull(), before + 1).cast("long").alias("line"),
        F.struct(F.lead(date_col).over(by_day).alias("start"), (before + F.col("_day_rows") + 1).alias("line"),
                 F.lead(F.col("_day")[0][drug_col]).over(by_day).alias("drug")).alias("_next_day"))

    # Every episode beside the one that follows it: on the same day, or first on the next.
    same_day = F.transform("_day", lambda x: F.struct(F.col(date_col).alias("start"), F.col("line"), x[drug_col].alias("drug")))
    following = F.concat(F.slice(same_day, 2, F.size("_day")), F.array("_next_day"))
    linked = scanned.select(id_col, date_col, "line", F.inline(F.arrays_zip("_day", following.alias("_next")))).select(
        id_col, date_col, "line", "_day.*", "_next")

    label = F.concat(F.col("line").cast("string"), F.lit("_"), F.col(drug_col))
    next_label = F.when(F.col("_next.start").isNotNull(), F.concat(F.col("_next.line").cast("string"), F.lit("_"), F.col("_next.drug")))
    links = F.array(
        F.struct(label.alias("next_label"), F.col(date_col).alias("next_start"), (F.col("_copies") - 1).alias(WEIGHT)),
        F.struct(next_label.alias("next_label"), F.col("_next.start").alias("next_start"), F.lit(1).cast("long").alias(WEIGHT)))
    return linked.select(*cols, "line", label.alias("label"), F.inline(links)).where(F.col(WEIGHT) > 0)


def therapy_lines(episodes: DataFrame, id_col: str = "patid", date_col: str = "start_date",
                  drug_col: str = "drug", tie_breaks: Sequence[str] = TIE_BREAKS) -> DataFrame:
    """Add ``line``, ``label``, ``next_label`` and ``next_start`` to dated episodes.

    ``line`` ranks the start date within the patient (ties share a rank and the
    next rank skips; a NULL date has no line).  ``label`` is ``<line>_<drug>``.
    The next values come from the following episode in date-then-tie-break
    order, so same-day episodes link to each other, and exact copies of an
    episode link to each other.  One row per input row.
    """
    return expand_copies(counted_therapy_lines(episodes, id_col, date_col, drug_col, tie_breaks))


def expand_copies(lines: DataFrame) -> DataFrame:
    """One row per episode again: repeat counted rows ``copies`` times (plain rows pass through)."""
    if WEIGHT not in lines.columns:
        return lines
    return replicate(lines, WEIGHT).drop(WEIGHT)


def linked_rows(lines: DataFrame, exclude_drug: str | None = "Cabz", drug_col: str = "drug") -> DataFrame:
    """The episodes a flow diagram counts: labelled, with a successor, not leaving ``exclude_drug``.

    Filtering happens after the windows, so dropped rows still served as successors.
    """
    keep = F.col("label").isNotNull() & F.col("next_label").isNotNull()
    if exclude_drug is not None:
        keep = keep & (F.col(drug_col) != F.lit(exclude_drug))
    return lines.where(keep)


def row_weight(df: DataFrame) -> F.Column:
    """How many rows a row stands for: its ``copies`` when counted, else 1."""
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1).cast("long")


def transition_links(lines: DataFrame, by: Sequence[str] = (), exclude_drug: str | None = "Cabz") -> DataFrame:
    """Count (source, target) transitions: one row per distinct pair (and ``by`` keys).

    Takes plain or counted lines; counted rows add their ``copies``.
    """
    return (linked_rows(lines, exclude_drug)
            .groupBy(*by, F.col("label").alias("source"), F.col("next_label").alias("target"))
            .agg(F.sum(row_weight(lines)).cast("long").alias("n")))


def _colour(drug):
    expr = None
    for name, colour in DRUG_COLOURS.items():
        expr = F.when(drug == name, F.lit(colour)) if expr is None else expr.when(drug == name, F.lit(colour))
    return expr.otherwise(F.lit(FALLBACK_COLOUR))


def flow_nodes(links: DataFrame, by: Sequence[str] = (), colours: Mapping[str, str] | None = None) -> DataFrame:
    """Nodes of the flow diagram, numbered from 0 within each ``by`` group.

    Order: line ascending, then first appearance in the list of all link
    sources followed by all link targets, links in (source, target) order.
    ``outflow``/``inflow`` sum the links leaving/entering a node (NULL if none);
    ``total`` prefers the outflow; ``display`` is ``name (n=total)``.
    """
    by = list(by)
    ends = links.select(*by, F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("source").alias("name"), "source", "target", "n"),
        F.struct(F.lit(1).alias("side"), F.col("target").alias("name"), "source", "target", "n"),
    )).alias("_e")).select(*by, "_e.*")
    nodes = ends.groupBy(*by, "name").agg(
        F.min(F.struct("side", "source", "target")).alias("_first"),
        F.sum(F.when(F.col("side") == 0, F.col("n"))).cast("long").alias("outflow"),
        F.sum(F.when(F.col("side") == 1, F.col("n"))).cast("long").alias("inflow"),
    )
    nodes = nodes.withColumn("line", F.substring_index("name", "_", 1).try_cast("long"))
    nodes = nodes.withColumn("drug", F.regexp_extract("name", r"^[^_]*_(.*)$", 1))
    order = Window.partitionBy(*by).orderBy(F.col("line").asc_nulls_last(), F.col("_first"))
    total = F.coalesce("outflow", "inflow")
    colour = _colour(F.col("drug")) if colours is None else _mapped(F.col("drug"), colours)
    return nodes.select(
        *by,
        (F.row_number().over(order) - 1).cast("long").alias("node_id"),
        "name", "line", "drug", "inflow", "outflow",
        total.alias("total"),
        F.concat(F.col("name"), F.lit(" (n="), total.cast("string"), F.lit(")")).alias("display"),
        colour.alias("colour"),
    )


def _mapped(drug, colours: Mapping[str, str]):
    expr = None
    for name, colour in colours.items():
        expr = F.when(drug == name, F.lit(colour)) if expr is None else expr.when(drug == name, F.lit(colour))
    return F.lit(FALLBACK_COLOUR) if expr is None else expr.otherwise(F.lit(FALLBACK_COLOUR))


def index_links(links: DataFrame, nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach ``source_id`` and ``target_id`` from the node table (both tables are link-sized)."""
    by = list(by)
    ids = nodes.select(*by, "name", "node_id")
    src = ids.withColumnRenamed("name", "source").withColumnRenamed("node_id", "source_id")
    tgt = ids.withColumnRenamed("name", "target").withColumnRenamed("node_id", "target_id")
    return links.join(src, [*by, "source"], "left").join(tgt, [*by, "target"], "left")
