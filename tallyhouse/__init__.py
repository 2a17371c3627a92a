"""Commercial reporting for a marketplace on Apache Spark, from raw exports to report data."""

from tallyhouse.measures import SavedSelections, Selection, evaluate
from tallyhouse.period import Period
from tallyhouse.session import build_session
from tallyhouse.sources.tables import TableArea
from tallyhouse.warehouse.model import Warehouse, open_warehouse

__all__ = [
    "Period",
    "SavedSelections",
    "Selection",
    "TableArea",
    "Warehouse",
    "build_session",
    "evaluate",
    "open_warehouse",
]
