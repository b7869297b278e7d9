"""A Python table function for SQL users: the words of a text with their positions.

Native ``posexplode(split(...))`` is faster and is what the jobs use; this
function exists for SQL written against LATERAL table functions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf


@udtf(returnType="pos int, word string")
class WordPositions:
    """Rows (pos, word) for the tokens of a text split at single spaces, empty tokens dropped."""

    def eval(self, text: str | None):
        if text is None:
            return
        pos = 0
        for word in text.split(" "):
            if word:
                yield pos, word
                pos += 1


def register_word_positions(spark: SparkSession, name: str = "word_positions") -> str:
    spark.udtf.register(name, WordPositions)
    return name
