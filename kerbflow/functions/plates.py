"""License plate normalization for matching across records."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_plate(plate: Column | str) -> Column:
    """Remove spaces and hyphens and uppercase ASCII letters. Return null if the result is empty."""
    return F.nullif(
        F.translate(plate, ascii_lowercase + " -", ascii_uppercase), F.lit("")
    )
