"""Array helpers shared by the fact and report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exploded(df: DataFrame, keep: list, array: Column | str, value: str, position: str | None = None) -> DataFrame:
    """``df.select(*keep, posexplode(array))`` without the filter the optimizer infers from it.

    For ``explode`` and ``posexplode`` Catalyst adds ``size(array) > 0`` and
    pushes it below the projection that computes ``array``; when the array is
    an expensive expression (JSON parsing, rule arrays) every row computes it
    twice.  The outer form infers nothing.  Its extra rows, for empty or null
    arrays, are the only ones with a null position and are dropped, so the
    result equals the plain explode, null elements included.
    """
    pos = position or "_pos"
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, value)).filter(F.col(pos).isNotNull())
    return out if position else out.drop(pos)
