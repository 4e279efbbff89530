"""Words of a text: maximal runs of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


@F.pandas_udf(LongType())
def _count_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        # bytes.split() cuts at exactly the six ASCII white space characters.
        yield pd.Series([len(text.encode().split()) for text in texts], dtype="int64")


def word_count(text: Column | str) -> Column:
    """Number of words of ``text``; a null text has none."""
    column = F.col(text) if isinstance(text, str) else text
    return _count_words(F.coalesce(column, F.lit("")))
