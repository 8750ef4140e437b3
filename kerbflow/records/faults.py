"""Schema validation errors for decoded messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def fault(body: Column, required_fields: Mapping[str, Column]) -> Column:
    """Return a ``(reason, bad_fields)`` error struct, or null if every required field is non-null.

    ``reason`` is ``no_value``, ``not_object`` or ``bad_fields``; field names are listed only for the last.
    """
    invalid_fields = F.concat_ws(
        ",",
        *[
            F.when(required_fields[name].isNull(), name)
            for name in sorted(required_fields)
        ],
    )

    def build_error(reason: str, fields: Column | None = None) -> Column:
        field_names = F.lit(None).cast("string") if fields is None else fields
        return F.struct(F.lit(reason).alias("reason"), field_names.alias("bad_fields"))

    return (
        F.when(F.col("msg_value").isNull(), build_error("no_value"))
        .when(body.isNull(), build_error("not_object"))
        .when(invalid_fields != "", build_error("bad_fields", invalid_fields))
    )
