"""Generic DataFrame operators; none of them knows a flight or weather column."""

from contrail.operators.latest import latest_by, order_columns
from contrail.operators.asof import asof_join

__all__ = ["latest_by", "order_columns", "asof_join"]
