"""Reference SQL of the queries, as stored beside them.

Each ``.sql`` file in ``plans/sql`` states in DuckDB SQL what one query
returns, over the tables registered as views under their own names. The
tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Streaming jobs end with exactly the rows of these batch queries, so the
# batch query's SQL states their result too.
STREAMING_EQUIVALENTS = {
    "streaming_ingest_review_lines": "ingest_review_lines",
    "streaming_word_counts_by_year": "word_counts_by_year",
    "streaming_top_words_per_year": "top_words_per_year",
    "streaming_product_yearly_avg_score": "product_yearly_avg_score",
    "streaming_product_pair_common_users": "product_pair_common_users",
    "streaming_leading_words_per_year": "leading_words_per_year",
    "streaming_first_pair_user_counts": "first_pair_user_counts",
}


def oracle_queries() -> dict[str, str]:
    sql = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    sql.update({name: sql[batch] for name, batch in STREAMING_EQUIVALENTS.items()})
    return sql
