"""Reusable column expressions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from buildlens.functions.common import (
    duration_secs,
    glob_match,
    fnmatch_match,
    clean_terminal,
    strip_terminal_escapes,
)
from buildlens.functions.ranking import global_row_number, running_last, running_max, running_sum

__all__ = [
    "duration_secs",
    "glob_match",
    "fnmatch_match",
    "clean_terminal",
    "strip_terminal_escapes",
    "global_row_number",
    "running_sum",
    "running_last",
    "running_max",
]
