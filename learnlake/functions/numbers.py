"""Numbers as reports show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def kpi_number(col: Column | str, scale: int = 0) -> Column:
    """Totals cut to whole numbers (scale 0), means rounded half up to ``scale`` places."""
    c = F.col(col) if isinstance(col, str) else col
    if scale == 0:
        return c.cast("long")
    return F.round(c.cast(DecimalType(38, 6)), scale)
