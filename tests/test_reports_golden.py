"""Golden tests of the six reports on small hand-written export files.

All lines below are made up for the tests. Expected outputs were worked out
by hand from the report definitions.
"""

from reviewlens.operators.words import top_k_by_count, top_k_by_label
from reviewlens.plans import epoch, iso
from reviewlens.plans.report_lines import (write_first_pair_report, write_leading_words_report,
                                           write_pair_report, write_avg_score_report,
                                           write_score_history_report, write_top_words_report)
from reviewlens.sources.ingest import EPOCH, parse_lines
from reviewlens.sources.reports import read_lines_in_order

HEADER = "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text"

EPOCH_FEED = [
    HEADER,
    "1,P1,U1,n,0,0,5,1262304000,Great tea! GREAT,t",
    "2,P2,U1,n,0,0,3,1262304000,don't buy,t",
    "3,P1,U2,n,0,0,4,1262304000,great & cheap,t",
    "4,P2,U2,n,0,0,2,1041379200,ok,t",
    "5,P1,U2,n,0,0,4,1262304000,tea,t",
    "6,P3,U2,n,0,0,1,1356998399,bad,t",
    "7,P3,U3,n,0,0,5,1356998400,late,t",
    "8,P3,U3,n,0,0,5,915148799,early,t",
    "9,P4,U4,n,0,0,5,915148800,first,t",
    "10,P4,U4,n,0,0,5,1041379199,edge,t",
    '11,P4,U1,n,0,0,5,1262304000,lost,"a, b"',
    "12,P5,U1,n,0,0,5,1262304000,lost,",
    "13,P5,U5,n,0,0,0,1262304000,!!!,t,,",
    "14,P6,U5,n,0,0,x,1262304000,tea,t",
    "15,P6,U6,n,0,0, 5,1262304000,,t",
    "16,P7,U6,n,0,0,5,2147483648,overflow,t",
    "17,,U6,n,0,0,5,1262304000,tea,t",
    "18,P7,,n,0,0,9,1262304000,,t",
]

ISO_FEED = [
    HEADER,
    "1,P2,U1,n,0,0,5,2010-01-05,Great tea,t",
    "2,P3,U1,n,0,0,4,2010-02-05,great tea,t",
    "3,P1,U1,n,0,0,3,2011-03-05,Great,t",
    "4,P2,U2,n,0,0, 4,2010-04-05,Great buy,t",
    "5,P3,U2,n,0,0,2,2012-05-05,(so) so,t",
    '6,P3,U3,n,0,0,1,2012-06-05,lost,"a, b"',
    "7,P1,U3,n,0,0,5,1998-07-05,Old,t",
    "8,P1,U4,n,0,0,5,2011-08-05,!!!,t",
]


def lines_df(spark, values):
    return spark.createDataFrame([(i, "feed.csv", v) for i, v in enumerate(values)],
                                 "line_id bigint, file_name string, value string")


def written(spark, writer, df, folder):
    writer(df, folder)
    return [r.line for r in read_lines_in_order(spark, folder).orderBy("line_no").collect()]


def test_top_words_report(spark, scratch_dir):
    report = epoch.top_summary_words(parse_lines(lines_df(spark, EPOCH_FEED), EPOCH))
    assert written(spark, write_top_words_report, report, f"{scratch_dir}/r1") == [
        "1999\tfirst 1", "2002\tedge 1", "2003\tok 1", "2010\ttea 4", "2010\tgreat 3", "2010\t& 1",
        "2010\tbuy 1", "2010\tcheap 1", "2010\tdon 1", "2010\tt 1", "2012\tbad 1", "2013\tlate 1"]


def test_top_words_in_rome_moves_new_year_eve(spark):
    reviews = parse_lines(lines_df(spark, EPOCH_FEED), EPOCH)
    utc = {(r.year, r.word) for r in epoch.top_summary_words(reviews).collect()}
    rome = {(r.year, r.word) for r in epoch.top_summary_words(reviews, tz="Europe/Rome").collect()}
    assert (2002, "edge") in utc and (2003, "edge") in rome
    assert (2012, "bad") in utc and (2013, "bad") in rome
    assert (1999, "early") in rome and (1998, "early") not in rome


def test_avg_score_report(spark, scratch_dir):
    report = epoch.yearly_mean_scores(parse_lines(lines_df(spark, EPOCH_FEED), EPOCH))
    assert written(spark, write_avg_score_report, report, f"{scratch_dir}/r2") == [
        "P1\t2010 4.333333333333333", "P2\t2003 2.0", "P2\t2010 3.0", "P3\t2012 1.0",
        "P5\t2010 0.0", "P7\t2010 9.0"]


def test_pair_report(spark, scratch_dir):
    report = epoch.pair_common_users(parse_lines(lines_df(spark, EPOCH_FEED), EPOCH))
    assert written(spark, write_pair_report, report, f"{scratch_dir}/r3") == [
        "P1 P2\t2", "P1 P3\t1", "P2 P3\t1", "P5 P6\t1", "P6 P7\t1"]


def test_staged_pair_report_reruns(spark, scratch_dir):
    reviews = parse_lines(lines_df(spark, EPOCH_FEED), EPOCH)
    first = epoch.run_staged_pair_report(spark, reviews, f"{scratch_dir}/stage", f"{scratch_dir}/out")
    again = epoch.run_staged_pair_report(spark, reviews, f"{scratch_dir}/stage", f"{scratch_dir}/out")
    expected = {("P1", "P2", 2), ("P1", "P3", 1), ("P2", "P3", 1), ("P5", "P6", 1), ("P6", "P7", 1)}
    assert {tuple(r) for r in first.collect()} == expected == {tuple(r) for r in again.collect()}
    lines = [r.line for r in read_lines_in_order(spark, f"{scratch_dir}/out/report-*").orderBy("line_no").collect()]
    assert lines == ["P1 P2\t2", "P1 P3\t1", "P2 P3\t1", "P5 P6\t1", "P6 P7\t1"]


def test_leading_words_report(spark, scratch_dir):
    report = iso.leading_words_from_lines(lines_df(spark, ISO_FEED))
    assert written(spark, write_leading_words_report, report, f"{scratch_dir}/r4") == [
        "(1998,[1-Old])", "(2010,[2-Great, 1-great])", "(2011,[1-Great])", "(2012,[1-])"]


def test_score_history_report(spark, scratch_dir):
    report = iso.score_history_from_lines(lines_df(spark, ISO_FEED))
    assert written(spark, write_score_history_report, report, f"{scratch_dir}/r5") == [
        "(P1,[2011-4.0])", "(P2,[2010-4.5])", "(P3,[2012-1.5, 2010-4.0])"]


def test_first_pair_report(spark, scratch_dir):
    report = iso.first_pair_counts_from_lines(lines_df(spark, ISO_FEED))
    assert written(spark, write_first_pair_report, report, f"{scratch_dir}/r6") == ["(P1-P3,1)", "(P2-P3,2)"]


def test_iso_reports_ignore_short_lines_and_bad_numbers(spark):
    lines = lines_df(spark, ISO_FEED + ["", "9,P1", "10,P2"])
    assert ({r.year: r.entries for r in iso.leading_words_from_lines(lines).collect()}
            == {r.year: r.entries for r in iso.leading_words_from_lines(lines_df(spark, ISO_FEED)).collect()})
    bad_score = lines_df(spark, ISO_FEED + ["", "9,P1", "10,P2", "9,P1,U9,n,0,0,x,2010-01-01,s,t"])
    history = {r.product_id: [tuple(e) for e in r.history]
               for r in iso.score_history_from_lines(bad_score).collect()}
    assert history == {"P1": [(2011, 4.0)], "P2": [(2010, 4.5)], "P3": [(2012, 1.5), (2010, 4.0)]}
    firsts = {tuple(r) for r in iso.first_pair_counts_from_lines(lines).collect()}
    assert firsts == {("P1", "P3", 1), ("P2", "P3", 2)}


def test_epoch_reports_are_empty_on_iso_feed(spark):
    reviews = parse_lines(lines_df(spark, ISO_FEED), EPOCH)
    assert epoch.top_summary_words(reviews).count() == 0
    assert epoch.yearly_mean_scores(reviews).count() == 0


def test_ranking_by_count_and_by_label(spark):
    counts = [("a", 10), ("b", 9), ("c", 100)] + [(w, 2) for w in "defghijkl"]
    df = spark.createDataFrame([(2010, w, c) for w, c in counts], "year int, word string, word_count bigint")
    by_count = [r.word for r in top_k_by_count(df, 10).orderBy("rank").collect()]
    assert by_count == list("cabdefghij")
    by_label = top_k_by_label(df, 10).collect()[0].entries
    assert by_label == ["9-b", "2-l", "2-k", "2-j", "2-i", "2-h", "2-g", "2-f", "2-e", "2-d"]


def test_writing_into_existing_folder_fails(spark, scratch_dir):
    report = epoch.pair_common_users(parse_lines(lines_df(spark, EPOCH_FEED), EPOCH))
    write_pair_report(report, f"{scratch_dir}/once")
    try:
        write_pair_report(report, f"{scratch_dir}/once")
        raised = False
    except Exception:
        raised = True
    assert raised
    assert read_lines_in_order(spark, f"{scratch_dir}/once").count() == 5


def test_single_file_reports_write_one_file(spark, scratch_dir):
    import glob
    report = iso.first_pair_counts_from_lines(lines_df(spark, ISO_FEED)).repartition(4)
    write_first_pair_report(report, f"{scratch_dir}/single")
    assert len(glob.glob(f"{scratch_dir}/single/part-*")) == 1


def test_trailing_carriage_return_stays_in_text(spark):
    rows = parse_lines(lines_df(spark, ["1,P1,U1,n,0,0,5,1262304000,s,body\r"]), EPOCH).collect()
    assert rows[0].text == "body\r" and rows[0].score == 5
