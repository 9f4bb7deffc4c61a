"""Text normalisation for matching hotel names.

Spark has no Unicode normal-form function, so the normalisation is a small
vectorised pandas UDF; everything around it stays in native expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalise(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """NFKC form, case-folded, trimmed, each run of white space collapsed to one space."""
    return names.map(_normalise, na_action="ignore")
