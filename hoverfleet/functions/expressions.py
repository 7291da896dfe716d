"""Column expressions: flight fuel, captured cells, row fingerprints and folded keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

FINGERPRINT_WIDTH = 15


def leg_fuel(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Fuel for a flight between two known points: 1 + floor of the Euclidean distance.

    Not a ceiling: a distance of exactly 14 costs 15. Coordinates are widened to long before
    squaring so large planes cannot overflow.
    """
    dx = x1.cast("long") - x2.cast("long")
    dy = y1.cast("long") - y2.cast("long")
    return (F.floor(F.sqrt((dx * dx + dy * dy).cast("double"))) + F.lit(1)).cast("int")


def fuel_between(a: Column, b: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Fuel from label ``a`` to label ``b``: 0 for equal labels (even unknown ones), NULL if either
    label is NULL or names no location (its coordinates are NULL), else :func:`leg_fuel`."""
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("int"))
        .when(a == b, F.lit(0))
        .otherwise(leg_fuel(x1, y1, x2, y2))
    )


def text_cell(col: Column) -> Column:
    """A value as captured text: integers in decimal, dates as yyyy-mm-dd, text unchanged."""
    return col.cast("string")


def cells(*cols: str) -> Column:
    return F.array(*[text_cell(F.col(c)) for c in cols])


def fingerprint(cells_col: Column, width: int = FINGERPRINT_WIDTH) -> Column:
    """A captured row's comparable text: NULL cells become empty, the row is padded with empty
    cells to ``width``, joined by '#', stripped of every space and lower-cased."""
    filled = F.transform(cells_col, lambda c: F.coalesce(c, F.lit("")))
    pad = F.array_repeat(F.lit(""), F.greatest(F.lit(0), F.lit(width) - F.size(filled)))
    joined = F.array_join(F.concat(filled, pad), "#")
    return F.lower(F.replace(joined, F.lit(" "), F.lit("")))


def _fold_text(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s.strip(" "))
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@pandas_udf(T.StringType())
def fold_key(values: pd.Series) -> pd.Series:
    """Key text trimmed of spaces, decomposed (NFKD) without combining marks, then lower-cased."""
    return values.map(_fold_text)
