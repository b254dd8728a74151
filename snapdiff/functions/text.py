"""Text normalisation that Spark has no built-in for, as a vectorised pandas UDF."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def text_fold(s: pd.Series) -> pd.Series:
    """NFC normal form, white space removed at both ends, full Unicode case folding."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().casefold())


# Ship this module's code with the function itself, so Python workers do not need
# the package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
