"""The report's 35 measures, evaluated under slicer settings and grouped by dimension columns."""

from tallyhouse.measures.catalog import MEASURES, Measure, Scope
from tallyhouse.measures.evaluation import ScopeError, evaluate
from tallyhouse.measures.formats import formatted
from tallyhouse.measures.selection import SavedSelections, Selection

__all__ = [
    "MEASURES",
    "Measure",
    "SavedSelections",
    "Scope",
    "ScopeError",
    "Selection",
    "evaluate",
    "formatted",
]
