"""Text helpers shared by the training-data operators."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"[\x20\x09-\x0D]"
#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
_BLANK = re.compile(BLANK)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def word_count(text: str) -> Column:
    """Number of words in a text column; null counts as empty."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def slices(texts, max_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of ``texts`` that hold about ``max_chars`` characters at most.

    An Arrow batch is cut by rows, so a few long texts can make it large; the
    temporaries of a vectorised step are bounded by working on one run at a time.
    """
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > start and size + n > max_chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def matching(df: DataFrame, chosen: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``chosen``; a null equals a null."""
    on = reduce(and_, (df[k].eqNullSafe(chosen[k]) for k in keys))
    return df.join(chosen, on, "left_semi")


def parts(text: str, size: int = 1_000_000) -> Iterator[str]:
    """The text in consecutive parts of about ``size`` characters, each but the first beginning with a blank.

    Words stay whole, so a stretch without a blank is one part however long it is.
    """
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + size)
        end = blank.start() if blank else len(text)
        yield text[start:end]
        start = end
