"""Quoted export records against a plain reader that goes line by line."""

import random
import re

import pytest

from reviewlens.plans.tables import epoch_lines
from reviewlens.sources import quoted
from reviewlens.sources.lines import LINE_SCHEMA


def plain_records(lines):
    """{(file, first line): fields or None} from (line_id, file_name, value) rows"""
    records, open_in = [], {}
    for line_id, name, value in sorted(lines, key=lambda r: (r[1], r[0])):
        record = open_in.get(name)
        if record and record[2].count('"') % 2 and not re.match("[0-9]+,", value):
            record[2] += "\n" + value
        else:
            open_in[name] = record = [name, line_id, value]
            records.append(record)
    out = {}
    for name, line_id, text in records:
        text, fields, inside = text.removesuffix("\r"), [""], False
        for c in text:
            inside ^= c == '"'
            if c == "," and not inside:
                fields.append("")
            else:
                fields[-1] += c
        fields = [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]
        good = text.count('"') % 2 == 0 and len(fields) >= 10 and not any(fields[10:])
        out[name, line_id] = fields[:10] if good else None
    return out


def found(df):
    rows = df.select("file_name", "line_id", "record", quoted.quoted_fields("record").alias("f")).collect()
    return {(r.file_name, r.line_id): r.f[:10] if r.record.count('"') % 2 == 0 and len(r.f) >= 10 and not any(r.f[10:]) else None
            for r in rows}


@pytest.mark.parametrize("block", [1 << 16, 5])
def test_records_of_random_pieces(spark, block):
    # Invented lines made of the pieces that matter: numbers, commas, quotes, marks and line ends.
    rng = random.Random(block)
    pieces = ["1,", "22,", ",", '"', '""', "a", "\x01", "\x01,", ".", "\r", ",,,,,,,,,", "", '"x,y"']
    lines = [(i, f"f{i % 3}", "".join(rng.choices(pieces, k=rng.randrange(6)))) for i in range(600)]
    table = spark.createDataFrame(lines, LINE_SCHEMA).repartition(4)
    assert found(quoted.join_records(table, block)) == plain_records(lines)


def test_exports_lose_no_record(spark, sf0001, tmp_path):
    lines = epoch_lines(spark, sf0001)
    quoted.ingest_quoted(lines, f"{tmp_path}/out")
    want = plain_records([tuple(r) for r in lines.select("line_id", "file_name", "value").collect()])
    rows = quoted.read_quoted(spark, f"{tmp_path}/out").collect()
    assert {r.line_id: (r.product_id, r.summary, r.text) for r in rows} == {
        i: (f[1], f[8], f[9]) for (_, i), f in want.items() if f}
    bad = quoted.read_quoted(spark, f"{tmp_path}/out", "quarantine").collect()
    assert {(r.file_name, r.line_id) for r in bad} == {k for k, f in want.items() if f is None}
