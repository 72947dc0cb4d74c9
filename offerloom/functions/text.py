"""Text normalization for case- and accent-insensitive matching of user input."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def folded(column: str) -> Column:
    """Strip accents, lowercase and trim spaces. Uses a pandas UDF because Spark has no Unicode decomposition."""

    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(_normalize_text, na_action="ignore")

    return pandas_udf(normalize, StringType())(column)


def _normalize_text(text: str) -> str:
    chars = (
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char) != "Mn"
    )
    return "".join(chars).lower().strip(" ")
