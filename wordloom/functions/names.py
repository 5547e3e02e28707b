"""Names in one form for comparison."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda n: unicodedata.normalize("NFC", n), na_action="ignore")


def plain_name(name: str) -> Column:
    """A name in composed Unicode and lower case, each run of white space as one space."""
    return F.regexp_replace(F.lower(_composed(name)), r"(?U)\s+", " ")
