"""Queries without SQL checked by exact round trips and brute force."""

from collections import Counter
from datetime import datetime
from zoneinfo import ZoneInfo

from reviewlens.functions.numbers import parse_int32
from reviewlens.operators.pairs import user_product_pairs
from reviewlens.plans import epoch
from reviewlens.plans.tables import epoch_lines
from reviewlens.sources.lines import split_fields, well_formed


def test_staged_pair_users_round_trip(spark, odd, scratch_dir):
    reviews = epoch.epoch_reviews(spark, odd)
    staged = epoch.stage_pair_users_to(reviews, f"{scratch_dir}/staged")
    direct = user_product_pairs(epoch.stageable_reviews(reviews)).select("product_a", "product_b", "user_id")
    assert Counter(tuple(r) for r in staged.collect()) == Counter(tuple(r) for r in direct.collect())


def test_rome_years_match_python_zone_rules(spark, sf001):
    got = {r.line_id: r.year for r in epoch.review_epoch_years(spark, sf001, tz="Europe/Rome").collect()}
    fields = well_formed(split_fields(epoch_lines(spark, sf001)))
    times = {r.line_id: r.t for r in fields.select("line_id", parse_int32("time").alias("t")).collect()}
    rome = ZoneInfo("Europe/Rome")
    want = {k: (None if t is None else datetime.fromtimestamp(t, rome).year) for k, t in times.items()}
    assert got == want


def test_utc_years_match_python(spark, odd):
    got = {r.line_id: r.year for r in epoch.review_epoch_years(spark, odd).collect()}
    fields = well_formed(split_fields(epoch_lines(spark, odd)))
    times = {r.line_id: r.t for r in fields.select("line_id", parse_int32("time").alias("t")).collect()}
    want = {k: (None if t is None else datetime.fromtimestamp(t, ZoneInfo("UTC")).year) for k, t in times.items()}
    assert got == want


def test_multi_file_report_reads_back_in_order(spark, sf001, scratch_dir):
    import glob

    from reviewlens.plans.report_lines import write_pair_report
    from reviewlens.sources.reports import read_lines_in_order

    report = epoch.product_pair_common_users(spark, sf001)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_pair_report(report, f"{scratch_dir}/pairs")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(f"{scratch_dir}/pairs/part-*")) > 1
    lines = read_lines_in_order(spark, f"{scratch_dir}/pairs").orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    expected = sorted((r.product_a, r.product_b, r.common_users) for r in report.collect())
    assert [r.line for r in lines] == [f"{a} {b}\t{n}" for a, b, n in expected]
