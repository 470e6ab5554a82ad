"""Text normalisation for review analysis.

Spark has no Unicode normalisation function, so NFC runs in a vectorised
(Arrow-batched) pandas UDF; tokenising stays on the JVM with a regular
expression over Unicode letter and digit classes.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A term is a maximal run of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


@F.pandas_udf(T.StringType())
def nfc_lower(texts: pd.Series) -> pd.Series:
    """NFC-normalised, lower-cased text (composed and decomposed accents agree)."""
    return texts.str.normalize("NFC").str.lower()


def terms(text: Column) -> Column:
    """Array of the terms of an already normalised text."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents, with single spaces between words;
    null if nothing is left."""

    def plain(name: str | None) -> str | None:
        letters = (c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c)[0] != "M")
        return " ".join("".join(letters).lower().split()) or None

    return names.map(plain)
