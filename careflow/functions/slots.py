"""The appointment slot grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bookable start times: half-hourly 08:00-11:30 and 13:30-17:00 (16 slots), in grid order.
SLOT_GRID: tuple[str, ...] = (
    "08:00", "08:30", "09:00", "09:30", "10:00", "10:30", "11:00", "11:30",
    "13:30", "14:00", "14:30", "15:00", "15:30", "16:00", "16:30", "17:00",
)


def grid_array(grid: tuple[str, ...] = SLOT_GRID) -> Column:
    return F.array(*[F.lit(t) for t in grid])


def on_grid(time_col: Column | str, grid: tuple[str, ...] = SLOT_GRID) -> Column:
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return c.isin(*grid)
