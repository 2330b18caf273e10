"""Column expressions shared by all layers."""

from courtside.functions.casts import clean_code, text_to_bool, text_to_double, text_to_int, typed
from courtside.functions.codes import CURRENT_TEAMS, MARKERS, UNUSED_DATASETS
from courtside.functions.ratios import ratio

__all__ = [
    "CURRENT_TEAMS",
    "MARKERS",
    "UNUSED_DATASETS",
    "clean_code",
    "ratio",
    "text_to_bool",
    "text_to_double",
    "text_to_int",
    "typed",
]
