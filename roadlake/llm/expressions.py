"""Small helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it.

    Spark would otherwise repeat the expression at every mention, inside a
    lambda even once per element.
    """
    return F.transform(F.array(value), use)[0]


FOLD_BLOCK = 256


def fold_list(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Walk through ``items`` and gather what ``step(state, item)`` finds: the next state, and a list (type ``kind``) to add.

    A list that grows by one element at a time is copied each time.  Here that
    only happens within blocks of FOLD_BLOCK items, so long lists take linear time.
    """
    def add(done: Column, item: Column) -> Column:
        following, found = step(done["state"], item)
        return F.struct(following.alias("state"), F.concat(done["found"], found).alias("found"))

    def block(done: Column, i: Column) -> Column:
        start = F.struct(done["state"].alias("state"), F.array().cast(kind).alias("found"))
        return bind(F.aggregate(F.slice(items, i * FOLD_BLOCK + 1, F.lit(FOLD_BLOCK)), start, add), lambda own: F.struct(
            own["state"].alias("state"), F.concat(done["found"], F.array(own["found"])).alias("found")))

    blocks = F.sequence(F.lit(0), F.floor(F.size(items) / FOLD_BLOCK).cast("int"))
    start = F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("found"))
    return F.flatten(F.aggregate(blocks, start, block)["found"])
