"""Builders for small hand-made tables in the stored schemas."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pvfleet.schemas import READINGS

UTC = timezone.utc


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def reading(**values):
    """One readings row: identity defaults plus the given measures (decimals from numbers)."""
    base = {
        "site_name": "site_a",
        "source_type": "deye",
        "inverter_name": "inv1",
        "inverter_sn": "SN-TEST-1",
        "poll_success": True,
    }
    base.update(values)
    row = []
    for f in READINGS.fields:
        v = base.get(f.name)
        if v is not None and f.dataType.typeName() == "decimal" and not isinstance(v, Decimal):
            v = Decimal(str(v))
        row.append(v)
    return tuple(row)


def readings_df(spark, rows):
    return spark.createDataFrame([reading(**r) for r in rows], READINGS)
