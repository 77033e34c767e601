"""Streaming jobs fed file by file, stopped and restarted, end equal to the batch jobs."""

import os

from pyspark.sql import functions as F

from reviewlens.plans import epoch, iso
from reviewlens.plans.tables import epoch_lines, iso_lines
from reviewlens.sources.ingest import EPOCH, parse_lines, quarantine_lines
from reviewlens.streaming import jobs
from reviewlens.streaming.sinks import commit_batch, read_changelog


def rows(df):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def write_parts(lines, folder, parts, start, stop):
    """Write line-id slices of the table as separate files, newest times first."""
    ids = lines.select(F.pmod(F.col("line_id"), F.lit(parts)).alias("_part"), "*")
    for p in range(start, stop):
        ids.where(F.col("_part") == parts - 1 - p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def run_in_two_sessions(spark, start, lines, folder, parts=4):
    """First run sees half the files one per batch; the restart sees the rest."""
    src, out, ck = f"{folder}/in", f"{folder}/out", f"{folder}/ck"
    write_parts(lines, src, parts, 0, parts // 2)
    for q in _list(start(spark, src, out, ck, files_per_trigger=1)):
        q.awaitTermination()
    write_parts(lines, src, parts, parts // 2, parts)
    for q in _list(start(spark, src, out, ck, files_per_trigger=1)):
        q.awaitTermination()
    return out


def _list(q):
    return q if isinstance(q, list) else [q]


def src_glob(folder):
    return f"{folder}/in/*"


def test_streaming_ingest_matches_batch(spark, sf0001, scratch_dir):
    lines = epoch_lines(spark, sf0001)
    out = run_in_two_sessions(spark, lambda s, src, o, c, files_per_trigger: jobs.start_ingest(
        s, src_glob(scratch_dir), o, c, files_per_trigger), lines, scratch_dir)
    assert rows(jobs.read_ingested(spark, out)) == rows(parse_lines(lines, EPOCH))
    assert rows(jobs.read_ingested(spark, out, "quarantine")) == rows(quarantine_lines(lines))


def test_streaming_word_counts_and_top_words(spark, sf0001, scratch_dir):
    lines = epoch_lines(spark, sf0001)
    out = run_in_two_sessions(spark, lambda s, src, o, c, files_per_trigger: jobs.start_word_counts(
        s, src_glob(scratch_dir), o, c, files_per_trigger), lines, scratch_dir)
    assert rows(jobs.read_word_counts(spark, out)) == rows(epoch.word_counts_by_year(spark, sf0001))
    assert rows(jobs.read_top_words(spark, out)) == rows(epoch.top_words_per_year(spark, sf0001))


def test_streaming_means(spark, sf0001, scratch_dir):
    lines = epoch_lines(spark, sf0001)
    out = run_in_two_sessions(spark, lambda s, src, o, c, files_per_trigger: jobs.start_yearly_means(
        s, src_glob(scratch_dir), o, c, files_per_trigger), lines, scratch_dir)
    got = {(r.product_id, r.year): r.avg_score for r in jobs.read_yearly_means(spark, out).collect()}
    want = {(r.product_id, r.year): r.avg_score for r in epoch.product_yearly_avg_score(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_streaming_pairs(spark, sf0001, scratch_dir):
    lines = epoch_lines(spark, sf0001)
    out = run_in_two_sessions(spark, lambda s, src, o, c, files_per_trigger: jobs.start_pair_counts(
        s, src_glob(scratch_dir), o, c, files_per_trigger), lines, scratch_dir)
    assert rows(jobs.read_pair_counts(spark, out)) == rows(epoch.product_pair_common_users(spark, sf0001))


def test_streaming_leading_words(spark, sf0001, scratch_dir):
    lines = iso_lines(spark, sf0001)
    out = run_in_two_sessions(spark, lambda s, src, o, c, files_per_trigger: jobs.start_leading_word_counts(
        s, src_glob(scratch_dir), o, c, files_per_trigger), lines, scratch_dir)
    assert rows(jobs.read_leading_words(spark, out)) == rows(iso.leading_words_per_year(spark, sf0001))


def test_streaming_first_pairs_with_late_smaller_ids(spark, sf0001, scratch_dir):
    lines = iso_lines(spark, sf0001)
    out = run_in_two_sessions(spark, lambda s, src, o, c, files_per_trigger: jobs.start_first_pairs(
        s, src_glob(scratch_dir), o, c, files_per_trigger), lines, scratch_dir)
    assert rows(jobs.read_first_pair_counts(spark, out)) == rows(iso.first_pair_user_counts(spark, sf0001))


def test_late_line_moves_a_first_pair(spark, scratch_dir):
    # Made-up lines: the second file brings an older review that changes U1's first pair.
    first = ["5,P2,U1,n,0,0,5,2010-01-01,a,t", "6,P3,U1,n,0,0,5,2010-01-01,a,t"]
    late = ["1,P1,U1,n,0,0,5,2010-01-01,a,t"]
    src, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for name, values in (("a", first), ("b", late)):
        df = spark.createDataFrame([(hash(v) & 0xFFFF, "f", v) for v in values],
                                   "line_id bigint, file_name string, value string")
        df.coalesce(1).write.parquet(f"{src}/{name}")
        jobs.start_first_pairs(spark, f"{src}/*", out, ck).awaitTermination()
        if name == "a":
            assert rows(jobs.read_first_pair_counts(spark, out)) == [("P2", "P3", 1)]
    assert rows(jobs.read_first_pair_counts(spark, out)) == [("P1", "P2", 1)]


def test_new_products_pair_with_earlier_ones_only_once(spark, scratch_dir):
    # Made-up lines: the second file repeats a review of the first and adds a product of the same reviewer.
    files = {"a": ["1,P2,U1,n,0,0,5,1,a,t", "2,P3,U1,n,0,0,5,1,a,t"], "b": ["3,P2,U1,n,0,0,5,1,a,t", "4,P1,U1,n,0,0,5,1,a,t"]}
    src, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for name, values in files.items():
        df = spark.createDataFrame([(i, name, v) for i, v in enumerate(values)],
                                   "line_id bigint, file_name string, value string")
        df.coalesce(1).write.parquet(f"{src}/{name}")
        jobs.start_pair_counts(spark, f"{src}/*", out, ck).awaitTermination()
    changes = read_changelog(spark, out, jobs.PAIR_DELTA_SCHEMA)
    assert rows(changes.select("product_a", "product_b", "users")) == [("P1", "P2", 1), ("P1", "P3", 1), ("P2", "P3", 1)]
    assert rows(changes.groupBy("batch_id").count().select("count")) == [(1,), (2,)]


def test_unfinished_batches_are_written_again(spark, scratch_dir):
    schema = spark.range(0).schema
    table = f"{scratch_dir}/changes"
    spark.range(5).write.parquet(f"{table}/batch_id=0/attempt=stopped")
    os.remove(f"{table}/batch_id=0/attempt=stopped/_SUCCESS")
    assert read_changelog(spark, table, schema).count() == 0
    assert commit_batch(spark.range(3), table, 0)
    assert not commit_batch(spark.range(9), table, 0)
    assert commit_batch(spark.range(1), table, 1)
    assert sorted(tuple(r) for r in read_changelog(spark, table, schema).collect()) == [(0, 0), (0, 1), (1, 0), (2, 0)]
