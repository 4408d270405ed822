"""A space-filling curve: rows that are close in several columns at once lie close on one line."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def curve_place(places: Sequence[Column], bits: int = 10) -> Column:
    """The place on a Z-order curve of a point whose coordinates lie in [0, 1).

    The bits of the coordinates take turns, the highest first, so every column
    narrows the range of another column's values down by about the same.
    """
    if len(places) * bits > 62:
        raise ValueError("the curve's places must fit into 62 bits")
    cells = [F.floor(p * (1 << bits)) for p in places]
    turns = [
        F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * len(cells) + len(cells) - 1 - i)
        for i, cell in enumerate(cells) for bit in range(bits)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), turns)
