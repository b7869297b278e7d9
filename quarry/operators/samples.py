"""Random draws that depend on the seed and the data only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_draw(seed: int) -> Column:
    """A number from 0 to below 1 for every row of a table read from files, by seed, file name and place in the file."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return F.pmod(place, F.lit(2**52)) / F.lit(float(2**52))
