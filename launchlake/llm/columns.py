"""Keeps columns that an operator does not use out of its way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with every column but the ``used`` ones under a name that no operator uses, and a function
    that gives a result its columns back, in order and by name, with the result's new ones after them."""
    names = {c: c if c in used else f"_aside_{i}" for i, c in enumerate(docs.columns)}
    plain = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])

    def restore(result: DataFrame) -> DataFrame:
        new = [c for c in result.columns if c not in names.values()]
        return result.select(*[F.col(name).alias(c) for c, name in names.items()], *new)

    return plain, restore
