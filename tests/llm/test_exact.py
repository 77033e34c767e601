import hashlib
import re

import numpy as np
import pytest

from reviewlens.llm import exact


def plain_copies(docs):
    """{doc_id: (keep_id, group size, digest)}"""
    groups = {}
    for i, text in docs.items():
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {i: (min(rows)[1], len(rows), hashlib.sha256(text.encode()).hexdigest())
            for text, rows in groups.items() for _, i in rows}


@pytest.fixture(scope="module")
def copied(texts):
    """The invented texts and copies of them with other white space; one text is very frequent."""
    copies = {1000 + i: re.sub(" ", " \n", t) for i, t in texts.items() if t and i % 3 == 0}
    return texts | copies | {2000 + i: "the  same" if i % 9 else "thesame" for i in range(300)}


def found(rows):
    rows = rows.collect()
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    return {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows}


def test_copies_match_plain_search(spark, copied):
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in copied.items()], "doc_id long, text string, key int, page int")
    assert found(exact.exact_duplicates(table.repartition(4))) == plain_copies(copied)


def test_frequent_texts_on_many_pages(spark, copied, monkeypatch):
    monkeypatch.setattr(exact, "BUCKET_BYTES", 500)
    table = spark.createDataFrame(list(copied.items()), "doc_id long, text string").repartition(4)
    assert found(exact.exact_duplicates(table)) == plain_copies(copied)


def test_colliding_keys_are_told_apart_by_bytes():
    rows = [(7, 0, True, text, chars, i, 1) for i, (text, chars) in enumerate([(b"a", 1), (b"b", 1), (b"a", 3), (b"b", 1)])]
    batch = exact.pa.RecordBatch.from_arrays(list(map(exact.pa.array, zip(*rows))),
                                             ["key", "page", "paged", "text", "chars", "doc_id", "copies"])
    entries = exact.pa.Table.from_batches(exact._chains([batch])).to_pylist()
    assert [(e["text"], e["doc_id"], e["copies"]) for e in entries] == [(b"a", 2, 2), (b"b", 1, 2)]


def test_only_overfull_buckets_split():
    buckets, pages = exact.directory(np.array([9, 1, 1, 1, 0, 2, 2, 0]), 4)
    assert buckets.tolist() == [0, 1, 2, 2, 4, 4, 4, 4]
    assert pages.tolist() == [3, 1, 1, 1, 1, 1, 1, 1]


def test_repeated_rows_nulls_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a "), (2, None), (3, " ")], "doc_id long, text string")
    rows = exact.exact_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 3, True), (1, 0, 3, False), (1, 0, 3, False), (2, 3, 2, False), (3, 3, 2, True)]
    assert exact.exact_duplicates(table.limit(0)).count() == 0
