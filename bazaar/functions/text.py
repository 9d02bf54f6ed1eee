"""Text encodings of whole rows: pipe-joined row text and CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "\\N"


def row_text(cols: list[str]) -> Column:
    """Columns joined by ``|`` with null written as ``\\N``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit(NULL_MARK)) for c in cols])


def csv_field(c: str) -> Column:
    """One CSV field: null empty, empty string ``""``, quoted when it holds a comma, quote or line break."""
    v = F.col(c)
    needs_quotes = v.rlike('[,"\r\n]') | (v == F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(v)


def csv_line(cols: list[str]) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])
