"""Typed scans of the fleet's tables.

A table lives at ``<base>/<name>.parquet`` (one file or a folder of part files,
possibly partitioned by ``local_date``). Every scan uses the declared schema
from :mod:`pvfleet.schemas`; column pruning and filters on ``time`` reach the
Parquet reader because nothing between the scan and the operators is opaque.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvfleet import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of the fleet layout with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a table written by a job (any folder) with the schema of ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)
