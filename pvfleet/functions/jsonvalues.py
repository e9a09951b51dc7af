"""Reading loosely typed JSON payloads with Variant.

Device and weather APIs send a number as a number, a quoted number, null,
nothing, or junk. ``try_parse_json`` keeps the JSON type of every leaf, so the
rules below can tell ``0`` from ``"0"`` (Python truthiness differs) and an
integer string from a fractional one, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
#: Letters that no number has; a cast would also read ``true``, ``NaN`` or ``1f``.
WORDS = "[A-DF-Za-df-z]"
NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse(body: Column) -> Column:
    """JSON text to Variant; NULL when the text is not JSON."""
    return F.try_parse_json(body)


def get(v: Column, path: str) -> Column:
    """The Variant at ``path`` ('$.a.b[0]'); SQL NULL when missing, a Variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def kind(x: Column) -> Column:
    """JSON type name of a Variant ('BIGINT', 'STRING', 'OBJECT<...>', 'VOID' for null, ...)."""
    return F.schema_of_variant(x)


def is_object(x: Column) -> Column:
    return F.coalesce(kind(x).startswith("OBJECT"), F.lit(False))


def is_array(x: Column) -> Column:
    return F.coalesce(kind(x).startswith("ARRAY"), F.lit(False))


def is_number(x: Column) -> Column:
    k = kind(x)
    return F.coalesce(k.isin(*NUMERIC_TYPES) | k.startswith("DECIMAL"), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(kind(x) == "STRING", F.lit(False))


def is_null_or_missing(x: Column) -> Column:
    return x.isNull() | F.coalesce(F.is_variant_null(x), F.lit(False))


def as_double(x: Column) -> Column:
    """A finite number or numeric string as double; NULL for anything else, such as ``true`` or ``"NaN"``."""
    value = F.try_variant_get(x, "$", "double")
    return F.when((F.abs(value) < float("inf")) & ~as_string(x).rlike(WORDS), value)


def as_string(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


def as_decimal(x: Column, precision: int, scale: int) -> Column:
    """A number or numeric string rounded half away from zero to ``decimal(precision, scale)``.

    NULL when it is not numeric or does not fit.
    """
    return F.try_variant_get(x, "$", f"decimal({precision},{scale})")


def as_truncated_int(x: Column) -> Column:
    """An integer field the way ``int()`` reads it: numbers truncate toward zero,
    strings must be whole numbers, booleans are 0 or 1; NULL otherwise."""
    s = as_string(x)
    return (
        F.when(is_number(x), as_double(x).try_cast("int"))
        .when(is_string(x) & s.rlike(INT_TEXT), F.trim(s).try_cast("int"))
        .when(F.coalesce(kind(x) == "BOOLEAN", F.lit(False)), F.try_variant_get(x, "$", "int"))
    )


def truthy(x: Column) -> Column:
    """Python truthiness of a JSON value: null, missing, 0, "", [], {} and false are false."""
    k = kind(x)
    return (
        F.when(is_null_or_missing(x), F.lit(False))
        .when(is_number(x), F.coalesce(as_double(x) != 0, F.lit(True)))
        .when(k == "STRING", F.length(as_string(x)) > 0)
        .when(k == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(k.startswith("ARRAY"), F.coalesce(F.try_variant_get(x, "$", "array<variant>").isNotNull() & (F.size(F.try_variant_get(x, "$", "array<variant>")) > 0), F.lit(False)))
        .when(k.startswith("OBJECT"), k != "OBJECT<>")
        .otherwise(F.lit(True))
    )
