"""The command line, from input path to output path."""

import glob

import pytest

from reviewlens.__main__ import main
from reviewlens.plans import epoch
from reviewlens.plans.model import labelled_reviews
from reviewlens.plans.report_lines import REPORT_JOBS
from reviewlens.sources.ingest import read_ingested
from reviewlens.sources.lines import read_text_lines

# Made-up export lines; the first file's lines end in a carriage return and a line feed.
FILES = {
    "2011/01/a b+c.csv": "Id,ProductId,UserId,ProfileName,Num,Den,Score,Time,Summary,Text\r\n"
                         "1,P1,U1,Al,0,0,5,{t},Good tea,x\r\n2,P2,U1,Al,0,0,3,{t},Good,y\r\n",
    "b.csv": "3,P1,U2,Bo,0,0,4,{t},Nice tea,z\n\n4,P2,U2,Bo,0,0,1,{t},bad,w\n",
}


@pytest.fixture()
def exports(tmp_path):
    def write(time):
        for name, text in FILES.items():
            path = tmp_path / f"in{time}" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.replace("{t}", time).encode())
        return str(tmp_path / f"in{time}")
    return write


def lines_of(folder):
    return [line for path in sorted(glob.glob(f"{folder}/part-*")) for line in open(path, newline="").read().split("\n")[:-1]]


def test_text_exports_become_lines(spark, exports):
    rows = read_text_lines(spark, exports("7")).orderBy("file_name", "line_id").collect()
    want = [(name, line) for name, text in sorted(FILES.items()) for line in text.replace("{t}", "7").split("\n")[:-1]]
    assert [(r.file_name, r.value) for r in rows] == want
    assert len({r.line_id for r in rows}) == len(rows)
    assert [r.file_name for r in read_text_lines(spark, f"{exports('7')}/b.csv").collect()] == ["b.csv"] * 3


@pytest.mark.parametrize("report", sorted(REPORT_JOBS))
def test_reports_from_text_exports_and_line_tables(spark, exports, tmp_path, report):
    source = exports("2011-01-02" if report in ("leading_words_per_year", "product_score_history", "first_pair_user_counts")
                     else "1293926400")
    assert main(["--text", "report", report, source, f"{tmp_path}/from_text"]) == 0
    read_text_lines(spark, source).write.parquet(f"{tmp_path}/lines")
    assert main(["report", report, f"{tmp_path}/lines", f"{tmp_path}/from_table"]) == 0
    assert lines_of(f"{tmp_path}/from_text") == lines_of(f"{tmp_path}/from_table") != []


def test_ingest_and_staged_pairs_from_text_exports(spark, exports, tmp_path):
    source = exports("1293926400")
    assert main(["--text", "ingest", "epoch", source, f"{tmp_path}/ingested"]) == 0
    assert read_ingested(spark, f"{tmp_path}/ingested").count() == 5
    assert read_ingested(spark, f"{tmp_path}/ingested", "quarantine").count() == 1
    assert main(["--text", "staged-pairs", source, f"{tmp_path}/work", f"{tmp_path}/pairs"]) == 0
    assert lines_of(f"{tmp_path}/pairs/report-*") == ["P1 P2\t2"]
    assert main(["nonsense"]) == 2


def test_staged_report_follows_its_input(spark, tmp_path):
    make = lambda *rows: spark.createDataFrame(rows, "product_id string, user_id string")
    first, second = make(("a", "u"), ("b", "u")), make(("a", "u"), ("c", "u"))
    run = lambda df, out: [tuple(r) for r in epoch.run_staged_pair_report(spark, df, f"{tmp_path}/stage", f"{tmp_path}/{out}").collect()]
    assert run(first, "one") == [("a", "b", 1)] == run(first, "one")
    assert run(second, "two") == [("a", "c", 1)]
    with pytest.raises(FileExistsError):
        run(second, "one")
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError):
        run(first, "taken")


def test_ids_with_two_scores_are_not_learned_from(spark):
    rows = [(1, 5, "good"), (1, 9, "good"), (2, 4, "fine"), (2, 4, "fine"), (3, 9, "odd"), (4, 2, None), (5, None, "none")]
    table = spark.createDataFrame(rows, "review_id long, score int, summary string")
    assert [tuple(r) for r in labelled_reviews(table).collect()] == [(2, "fine", 1.0)]


def test_half_delivered_report_is_written_again(spark, tmp_path):
    reviews = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "a"), ("v", "b")], "user_id string, product_id string")
    run = lambda: [tuple(r) for r in epoch.run_staged_pair_report(spark, reviews, f"{tmp_path}/stage", f"{tmp_path}/out").collect()]
    assert run() == [("a", "b", 2)]
    # Without its marker, the report looks as after a stop on the way.
    marker, = tmp_path.glob("out/report-*/_SUCCESS")
    marker.rename(tmp_path / "marker")
    part = next(p for p in marker.parent.glob("part-*") if p.stat().st_size)
    part.rename(tmp_path / "part")
    assert run() == [("a", "b", 2)]
    assert len(list(tmp_path.glob("out/report-*"))) == 2
