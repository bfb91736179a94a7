"""Python functions on Spark: scalar UDFs callable from SQL, and batch maps.

These are for logic the built-in functions cannot express.  Both run
vectorised over Arrow batches: a registered scalar function receives and
returns pandas Series, and ``map_batches`` hands each partition over as an
iterator of pandas DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                 return_type: T.DataType | str):
    """Register a vectorised scalar function for SQL and return it for DataFrame use."""
    vectorised = F.pandas_udf(fn, return_type)
    spark.udf.register(name, vectorised)
    return vectorised


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: T.StructType | str) -> DataFrame:
    """Apply an iterator-to-iterator function to each partition's Arrow batches."""
    return df.mapInPandas(fn, schema)
