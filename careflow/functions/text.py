"""Text helpers.

The source system treats an empty string as NULL and skips NULL parts when
concatenating; Spark does neither, so the jobs use these helpers where the
difference shows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: Column | str) -> Column:
    """NULL for the empty string, the value otherwise."""
    c = col(c)
    return F.when(c != F.lit(""), c)


def concat_skip_null(*parts: Column | str) -> Column:
    """Concatenate, treating NULL parts as empty text (never NULL itself)."""
    return F.concat_ws("", *[col(p).cast("string") for p in parts])


def digits_only(c: Column | str) -> Column:
    """The ASCII digits of a text, in order; NULL stays NULL."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def html_escape(c: Column | str) -> Column:
    """Escape the four characters that break HTML text and attributes."""
    c = col(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def norm_status(c: Column | str = "ie_status_agenda") -> Column:
    """Appointment status as a clean upper-case code (``' e '`` -> ``'E'``)."""
    return F.upper(F.trim(col(c)))


def _name_key_one(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.upper().split())


def _name_key_batch(names: pd.Series) -> pd.Series:
    return names.map(_name_key_one, na_action="ignore")


_name_key_udf = None


def name_key(c: Column | str) -> Column:
    """Matching key for person names: accents removed (NFKD), upper case, single spaces.

    Unicode decomposition has no Spark built-in, so this one step runs as an
    Arrow-batched pandas function.
    """
    global _name_key_udf
    if _name_key_udf is None:
        _name_key_udf = F.pandas_udf(_name_key_batch, T.StringType())
    return _name_key_udf(col(c))


def materialize(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, computed once per row even under later filters.

    Catalyst pushes a filter below the projection that defines a column it
    reads, substituting the column's expression; a costly expression (a JSON
    parse, regex tests) would then run again inside the filter. Producing the
    column through a one-element ``explode`` (a Generate node) stops filters
    on it at that point, so the expression runs once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
