"""The most frequent words of a corpus, chosen without sorting it or sending each task's favourites anywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Steps of frequency between n and 2n.
STEPS = 32


def frequent_words(counts: DataFrame, size: int) -> pa.Table:
    """(word, n), from the most frequent on: at most ``size`` rows of ``counts``, which is read twice.

    Words are taken by steps of frequency, each whole or not at all, so only the chosen ones reach the driver.
    """
    step = F.floor(F.log2("n") * STEPS)
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    fitting = [s["step"] for s, total in zip(steps, np.cumsum([s["count"] for s in steps])) if total <= size]
    chosen = counts.where(step >= fitting[-1]) if fitting else counts.limit(0)
    return chosen.select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
