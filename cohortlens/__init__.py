"""cohortlens: patient-cohort analytics on Spark DataFrames.

The library turns the raw extracts of a clinical drug study into analysis
tables: treatment pathways, drug exposure, cohort summaries, adverse-event
incidence, Kaplan-Meier survival and data-quality reports.  Every operator is
a function from DataFrames to DataFrames built on Spark's own operators, so
the same code runs on a laptop and on a large cluster.

Layout:

* ``cohortlens.functions`` - column expressions (canonical keys, date text,
  study codes, name repair, cell formatting).
* ``cohortlens.operators`` - reusable table operators (ordered scans, exact
  quantiles, incidence tables, profiles, flow graphs, survival, Cox model).
* ``cohortlens.sources`` - reading extracts, publishing results, landing jobs.
* ``cohortlens.plans`` - the analysis jobs, each ``job(spark, data_dir)``.
* ``cohortlens.streaming`` - incremental landing and live incidence.
"""

__version__ = "0.1.0"
