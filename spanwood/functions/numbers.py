"""Number formatting for the text writers."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _repr_double(v: pd.Series) -> pd.Series:
    # Python's repr is the shortest decimal that reads back to the same double.
    return v.map(lambda x: None if pd.isna(x) else str(int(x)) if float(x).is_integer() else repr(float(x)))


def shortest_decimal(value) -> Column:
    """Integral values as integers, others as the shortest round-trip decimal."""
    v = F.col(value) if isinstance(value, str) else value
    fits = (v == F.floor(v)) & (F.abs(v) < F.lit(9.0e18))  # beyond that the function above writes all digits
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        fits, v.cast("decimal(38,0)").cast("string")
    ).otherwise(_repr_double(v))


def fixed_decimals(value, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals, half-up, no grouping."""
    v = F.col(value) if isinstance(value, str) else value
    return F.format_string(f"%.{digits}f", v)


# Ship this module's code with the UDF so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
