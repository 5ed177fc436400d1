"""Canonical spellings of names for grouping variants.

Spark SQL has no Unicode normalisation function, so this one step runs as an
Arrow-batched pandas UDF.  Callers apply it to distinct names only.  The UDF
is built inside a factory so that it is shipped to the Python workers by value.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _canonical_name_udf():
    def canonical(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(s):
            if s is None:
                return None
            return " ".join(unicodedata.normalize("NFKC", s).casefold().split())

        return names.map(one)

    return F.pandas_udf(canonical, StringType())


# NFKC form, case-folded, whitespace runs made one space and surrounding whitespace removed.
canonical_name = _canonical_name_udf()
