"""Row filters and projections of the review jobs.

Each filter returns its input's rows unchanged (same schema, repeats kept),
so they commute with each other and Catalyst can push them into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.dates import seconds_in_years
from reviewlens.functions.text import strip_control, summary_has_content


# Columns each report reads from a review: the words report, the score
# reports and the pair reports.
REPORT_FIELDS = {
    "words": ("review_time", "summary"),
    "scores": ("product_id", "review_time", "score"),
    "pairs": ("user_id", "product_id"),
}


def project_review_fields(df: DataFrame, cols: Iterable[str] | str) -> DataFrame:
    """Select the columns a report needs, by list or by report name.

    Projecting early lets Catalyst read only these columns from columnar
    storage.
    """
    names = REPORT_FIELDS[cols] if isinstance(cols, str) else tuple(cols)
    return df.select(*names)


def filter_required_fields(df: DataFrame, cols: Iterable[str] = ("product_id", "user_id")) -> DataFrame:
    """Keep rows whose columns are all present: non-NULL and not empty.

    Whitespace counts as present; nothing is trimmed.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.where(cond)


def filter_nonblank_summary(df: DataFrame, col: str = "summary") -> DataFrame:
    """Keep rows whose summary keeps a visible character once punctuation is gone."""
    return df.where(summary_has_content(col))


def filter_min_year(df: DataFrame, min_year: int = 1999, col: str = "review_time",
                    tz: str = "UTC") -> DataFrame:
    """Keep rows whose Unix-seconds time falls in ``min_year`` or later (no upper bound)."""
    return df.where(seconds_in_years(col, min_year, None, tz))


def filter_year_range(df: DataFrame, first_year: int = 2003, last_year: int = 2012,
                      col: str = "review_time", tz: str = "UTC") -> DataFrame:
    """Keep rows whose Unix-seconds time falls in ``[first_year, last_year]``."""
    return df.where(seconds_in_years(col, first_year, last_year, tz))


def filter_valid_score(df: DataFrame, col: str = "score") -> DataFrame:
    """Keep rows with a usable score: present and at least 0, no upper bound."""
    return df.where(F.col(col).isNotNull() & (F.col(col) >= 0))


def filter_header_rows(fields: DataFrame, time_col: str = "time") -> DataFrame:
    """Drop header-like lines: fewer than eight fields, or a stripped time of '' or 'Time'.

    Works on split lines (see ``sources.lines.split_fields``) and keeps them
    wherever they occur, so headers in the middle of a feed go too.
    """
    t = strip_control(time_col)
    return fields.where((F.col("n_fields") >= 8) & (t != "") & (t != "Time"))
