"""Reading study extracts and publishing results."""

from cohortlens.sources.tables import (
    EXTRACT_SCHEMAS,
    EXTRACTS,
    STUDY_TABLES,
    extract_columns,
    extracts_state,
    most_of_a_patient,
    parts_by_patient,
    read_extract,
    read_extract_csv,
    read_text_csv,
    tasks_for,
)
from cohortlens.sources.sinks import (
    dataset_dir,
    ensure_checkpoint_dir,
    latest_run,
    materialize,
    new_run,
    output_root,
    publish,
    publish_csv,
    scratch_dir,
    stored_table,
)

__all__ = [
    "EXTRACTS",
    "EXTRACT_SCHEMAS",
    "STUDY_TABLES",
    "extract_columns",
    "extracts_state",
    "read_extract_csv",
    "dataset_dir",
    "ensure_checkpoint_dir",
    "latest_run",
    "materialize",
    "most_of_a_patient",
    "new_run",
    "output_root",
    "parts_by_patient",
    "publish",
    "publish_csv",
    "read_extract",
    "read_text_csv",
    "scratch_dir",
    "stored_table",
    "tasks_for",
]
