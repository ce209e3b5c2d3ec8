"""Export one frame file per run and day for downstream tools."""

from pyspark.sql import DataFrame

from sojourn.operators.alignment import STANDARD_ALIGNMENT, Alignment
from sojourn.plans.dwell_report import lines_of_runs
from sojourn.plans.wide_frames import build_signal_spans
from sojourn.sinks.frame_files import write_frame_files
from sojourn.sources.metadata import Metadata
from sojourn.sources.raw_data import RawData, materialize_readable_lines


def export_frames(
    raw: RawData,
    metadata: Metadata,
    output_dir: str,
    alignment: Alignment = STANDARD_ALIGNMENT,
) -> DataFrame:
    """Write a file of all signals for each usable run and day that has data, and return the file listing."""
    readings = materialize_readable_lines(lines_of_runs(raw, metadata))
    return write_frame_files(
        build_signal_spans(readings, metadata.tags, metadata.runs, alignment),
        output_dir,
    )
