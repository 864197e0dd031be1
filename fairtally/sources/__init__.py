"""Typed, validated inputs: stream items, points, parsed point files, runs."""

from fairtally.sources.tables import load, stream_path, SCHEMAS
from fairtally.sources.items import classified_lines, item_rejects, parse_items, unique_lines
from fairtally.sources.points import clean_points, classify_points, point_rejects, set_dimensions
from fairtally.sources.point_files import (
    classify_lines,
    file_dimensions,
    point_line_rejects,
    read_point_lines,
)
from fairtally.sources.runs import valid_stream_runs, validate_clustering_runs, validate_stream_runs

__all__ = [
    "load",
    "stream_path",
    "SCHEMAS",
    "classified_lines",
    "item_rejects",
    "parse_items",
    "unique_lines",
    "clean_points",
    "classify_points",
    "point_rejects",
    "set_dimensions",
    "classify_lines",
    "file_dimensions",
    "point_line_rejects",
    "read_point_lines",
    "valid_stream_runs",
    "validate_clustering_runs",
    "validate_stream_runs",
]
