"""Text helpers that Spark has no built-in for."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runs in Python workers; shipping the code spares executors an installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (NULL stays NULL), Arrow-batched."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)
