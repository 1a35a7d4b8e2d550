"""Hash keys that give reproducible orders on any partitioning.

Random numbers drawn per row (rand(seed)) depend on where a row lands, so two
runs over the same data can split it differently. An MD5 of the seed and the
row's key columns gives the same order everywhere, in Spark and in SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(*parts) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of parts joined by '|'.

    Strings are taken as literal text, Columns as their values.
    """
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p if isinstance(p, Column) else F.lit(str(p)))
    return F.md5(F.concat(*pieces))
