"""Unicode forms of free text.

Spark has no Unicode normalisation built in, so these are vectorised pandas
UDFs. The functions are defined inside their callers so that they are shipped to
the Python workers by value and need no installed package there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def canonical(column: Column) -> Column:
    """NFC-normalised, white-space-trimmed, case-folded text; NULL stays NULL.

    Apply it to distinct values (after a grouping), never per row of a large table.
    """

    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda s: unicodedata.normalize("NFC", s).strip().casefold(), na_action="ignore")

    return pandas_udf(normalize, "string")(column)


def composed(column: Column) -> Column:
    """Text in Unicode NFC, nothing else changed; NULL stays NULL."""

    def normalize(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return pandas_udf(normalize, "string")(column)
