"""Column expressions shared by the operators: money, text and time."""

from tillroll.functions.money import (
    exact_price,
    line_amount,
    line_revenue,
    rounded_amount,
    rounded_ratio,
    to_double,
)
from tillroll.functions.stamps import cart_date, hours_between, stamp_day, stamp_time, utc_day
from tillroll.functions.text import dollars, entity_of, full_name, is_snapshot_name, snapshot_name

__all__ = [
    "cart_date",
    "dollars",
    "entity_of",
    "exact_price",
    "full_name",
    "hours_between",
    "is_snapshot_name",
    "line_amount",
    "line_revenue",
    "rounded_amount",
    "rounded_ratio",
    "snapshot_name",
    "stamp_day",
    "stamp_time",
    "to_double",
    "utc_day",
]
