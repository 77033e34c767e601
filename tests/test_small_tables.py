"""Row-level queries on small tables with expected rows written by hand."""

import pytest

from reviewlens.catalog import JOBS
from reviewlens.sources.lines import LINE_SCHEMA

ROWS = "review_id long, product_id string, user_id string, score int, review_time long, summary string"
START_2003, END_2012 = 1041379200, 1356998399


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(1, "a", "u", 5, START_2003, "Great, TEA!"), (2, "a", "v", -1, END_2012, "?!"), (3, "b", "u", None, END_2012 + 1, None),
            (4, "", "u", 0, START_2003 - 1, " x"), (5, "a", "u", 2, None, "")]
    spark.createDataFrame(rows, ROWS).write.parquet(f"{folder}/review_rows.parquet")
    lines = ["1,p,u,n,0,0,5,2010-01-02,s,t", "Id,p,u,n,0,0,5,Time,s,t", "2,p,u,n,0,0,5, ,s,t", "3,p,,,", "4,p,u,n,0,0,5,2010-1,s,t,,"]
    table = spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)], LINE_SCHEMA)
    table.write.parquet(f"{folder}/review_text_iso.parquet")
    table.write.parquet(f"{folder}/review_text_epoch.parquet")
    return folder


@pytest.mark.parametrize(("query", "ids"), [
    ("filter_required_fields", [1, 2, 3, 5]), ("filter_nonblank_summary", [1, 4]), ("filter_min_year", [1, 2, 3, 4]),
    ("filter_year_range", [1, 2]), ("filter_valid_score", [1, 4, 5])])
def test_row_filters(spark, tables, query, ids):
    assert sorted(r.review_id for r in JOBS[query](spark, tables).collect()) == ids


@pytest.mark.parametrize(("query", "columns", "expected"), [
    ("filter_header_rows", ["line_id"], [(0,), (4,)]),
    ("split_review_fields", ["line_id", "n_fields", "product_id", "user_id"],
     [(0, 10, "p", "u"), (1, 10, "p", "u"), (2, 10, "p", "u"), (3, 2, "p", None), (4, 10, "p", "u")]),
    ("review_iso_years", ["line_id", "year_text", "year"],
     [(0, "2010", 2010), (1, "Time", None), (2, " ", None), (4, "2010", None)]),
    ("summary_tokens", ["review_id", "position", "word"], [(1, 1, "great"), (1, 2, "tea"), (4, 1, "x")]),
    ("summary_leading_words", ["review_id", "word"], [(1, "Great"), (4, "")]),
    ("product_years_with_valid_score", ["product_id", "year"], [("a", 2003)]),
    ("product_avg_score", ["product_id", "avg_score"], [("a", 3.5)]),
    ("user_baskets", ["user_id", "products"], [("u", ["a", "b", "a"]), ("v", ["a"])]),
])
def test_rows_of_small_tables(spark, tables, query, columns, expected):
    found = [tuple(r) for r in JOBS[query](spark, tables).select(*columns).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
