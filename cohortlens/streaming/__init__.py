"""Structured Streaming jobs over arriving adverse-event extract files."""

from cohortlens.streaming.landing import incremental_event_landing, land_event_stream
from cohortlens.streaming.incidence import live_incidence, streaming_ae_incidence

__all__ = ["incremental_event_landing", "land_event_stream", "live_incidence", "streaming_ae_incidence"]
