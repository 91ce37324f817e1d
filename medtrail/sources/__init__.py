"""Readers, clinical loaders and writers."""

from medtrail.sources.clinical import load_diagnostics, load_lab_results, load_medications
from medtrail.sources.files import (
    parse_svmlight,
    read_code_file,
    read_code_sets,
    read_delimited,
    read_event_tables,
    read_svmlight,
    register_csv,
)
from medtrail.sources.sinks import (
    export_predictions,
    format_svmlight,
    load_models,
    save_models,
    svmlight_line,
    write_delimited,
    write_svmlight,
)

__all__ = [
    "export_predictions", "format_svmlight", "load_diagnostics", "load_lab_results", "load_medications",
    "load_models", "parse_svmlight", "read_code_file", "read_code_sets", "read_delimited",
    "read_event_tables", "read_svmlight", "register_csv", "save_models", "svmlight_line",
    "write_delimited", "write_svmlight",
]
