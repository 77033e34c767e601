import random

import numpy as np
import plain
import pyarrow as pa
import pytest

from reviewlens.llm import embeddings, groups, minhash, repeats
from reviewlens.llm.hashing import split_words, SPACED


@pytest.mark.parametrize("width", [40, 400])
def test_repeats_match_plain_search(documents, texts, width):
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in repeats.remove_repeats(documents, width).collect()}
    assert found == plain.repeats(texts, width)


def test_repeats_across_many_buckets(documents, texts, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in repeats.remove_repeats(documents, 60).collect()}
    assert found == plain.repeats(texts, 60)


def test_repeats_whose_copies_lie_in_neighbouring_buckets(spark, monkeypatch):
    # Invented texts: two copies of a passage and a third text with only part of it. With so many
    # buckets every run is a splitter, so copies are often dealt to different buckets.
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 40)
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    texts = []
    for _ in range(40):
        passage = letters(90)
        texts += [letters(20) + passage + letters(20), letters(20) + passage + letters(20), letters(20) + passage[:70] + letters(20)]
    texts = dict(enumerate(texts))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in repeats.remove_repeats(documents, 60).collect()}
    assert found == plain.repeats(texts, 60)


def test_multikey_quicksort_orders_by_both_tokens():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 9, 500).astype(np.uint64), rng.integers(0, 9, 500).astype(np.uint32)
    order = repeats.multikey_quicksort(a, b)
    assert list(zip(a[order], b[order])) == sorted(zip(a, b))


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_plain_comparison(documents, texts, width):
    rows = minhash.near_duplicates(documents, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain.near_duplicates(texts, width)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


@pytest.mark.parametrize(("limit", "value"), [("BLOCK_ROWS", 4), ("BLOCK_SHINGLES", 100)])
def test_near_duplicates_in_blocks(documents, texts, monkeypatch, limit, value):
    monkeypatch.setattr(minhash, limit, value)
    rows = minhash.near_duplicates(documents, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain.near_duplicates(texts, 4)


def test_a_large_group_of_alike_members_is_sent_about_once(spark):
    # Members 0 to 599 are all linked, 600 only with 599, and 601 with nothing.
    def work(rows):
        ids = np.sort(rows["doc_id"].to_numpy())

        def alike(i, rest):
            low, high = np.minimum(ids[i], ids[rest]), np.maximum(ids[i], ids[rest])
            return (high < 600) | (low == 599) & (high == 600)

        links = [(int(ids[i]), int(ids[j])) for i, j in groups.link_members(len(ids), alike)]
        return list(zip(*links, (-1, len(ids))))

    members = spark.range(602).select(groups.F.lit(7).alias("team"), groups.F.col("id").alias("doc_id"))
    found = groups.link_groups(members, "team", members.select("doc_id"), work, 20).collect()
    assert sum(r.b for r in found if r.a < 0) < 3 * 602
    links = spark.createDataFrame([r for r in found if r.a >= 0])
    assert {r.node: r.root for r in groups.connect(links).collect()} == dict.fromkeys(range(601), 0)


def test_groups_with_the_same_members_are_compared_once(spark):
    def work(rows):
        ids = sorted(rows["doc_id"].to_pylist())
        return list(zip(*((ids[0], i) for i in ids[1:])))

    # Repeated rows of a member count: groups 3 and 4 have the same smallest member and number of rows.
    teams = {0: [1, 2, 3], 1: [3, 2, 1], 2: [1, 2], 3: [1, 5, 5], 4: [1, 6, 6], 5: [8]}
    members = spark.createDataFrame([(t, i) for t, ids in teams.items() for i in ids], "team long, doc_id long")
    found = groups.link_groups(members, "team", members.select("doc_id").distinct(), work, 20).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2), (1, 2), (1, 3), (1, 5), (1, 5), (1, 6), (1, 6)]


def test_signatures_estimate_similarity():
    words = split_words([" ".join(map(str, range(2000))).encode()], SPACED).hashes
    a, b = (minhash.super_min_hash(np.sort(words[s])) for s in (slice(0, 900), slice(100, 1000)))
    assert abs((a == b).mean() - 0.8) < 0.15
    one = minhash.super_min_hash(words[:1])
    assert len(one) == minhash.SIGNATURE and sorted(one.astype(int)) == list(range(minhash.SIGNATURE))


def test_sets_signed_together_have_their_own_signatures(monkeypatch):
    # Sets end anywhere in a slice, one is longer than a slice, and one is empty.
    monkeypatch.setattr(minhash, "SLICE", 64)
    words = minhash.mix(np.arange(400, dtype=np.uint64))
    sizes = [1, 0, 300, 7, 92]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    together = minhash.super_min_hashes(words, owner, len(sizes))
    for k, signature in enumerate(together):
        assert (signature == minhash.super_min_hash(words[owner == k])).all()
        ranks = [minhash.super_min_hash(w[None]) for w in words[owner == k]]
        assert (signature == np.min([*ranks, np.full(minhash.SIGNATURE, minhash.SIGNATURE + 1.0)], axis=0)).all()


@pytest.mark.parametrize("kind", [pa.float32(), pa.float64()])
def test_unit_rows_of_sliced_and_chunked_columns(kind):
    vectors = np.random.default_rng(2).standard_normal((30, 6)).astype(kind.to_pandas_dtype())
    column = pa.array(list(vectors), pa.list_(kind))
    expected = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    assert np.allclose(embeddings.unit_rows(column.slice(5, 20), 20), expected[5:25], rtol=1e-12)
    chunks = pa.chunked_array([column.slice(20, 10), column.slice(0, 3)])
    assert np.allclose(embeddings.unit_rows(chunks, 13), expected[[*range(20, 30), 0, 1, 2]], rtol=1e-12)


def test_only_vectors_with_neighbours_are_searched(monkeypatch):
    searched = []
    monkeypatch.setattr(embeddings, "link_members", lambda n, linked: searched.append(n) or groups.link_members(n, linked))
    vectors = np.eye(9)[[0, 1, 2, 3, 2, 4, 5, 2]]
    n = len(vectors)
    rows = pa.table({"vec_id": range(10, 10 + n), "copies": [1] * n, "embedding": list(vectors), "buckets": [[7]] * n,
                     "bucket": [7] * n, "block": [0] * n, "home": [True] * n})
    assert list(zip(*embeddings._links(0.93)(rows))) == [(12, 14, 0), (12, 17, 0), (12, 12, 2), (14, 14, 2), (17, 17, 2)]
    assert searched == [3]


def test_embedding_links_match_plain_cosines(spark):
    rng = np.random.default_rng(2)
    rows = []
    for label in (1, 2):
        for center in rng.standard_normal((12, 16)):
            rows += [((center + s * rng.standard_normal(16)).tolist(), label) for s in (0, 0.1, 0.2, 0.3, 0.4)]
    rows += [rows[0]] * 5 + [(None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([1.0, None], 1), ([1.0, 2.0], 1),
                             ([], 1), (rows[0][0], None), ([float("inf")] * 16, 2)]
    rows = [(i, v, label) for i, (v, label) in enumerate(rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("copies", groups.F.lit(1))
    want = plain.embedding_links(rows)
    for block in (1024, 3):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(embeddings, "BLOCK_ROWS", block)
            found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_embeddings(table).collect()}
        assert found == want
    assert embeddings.link_embeddings(table.limit(0)).count() == 0


def test_links_found_with_several_hyperplanes_a_table(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", 16)
    rng = np.random.default_rng(8)
    rows = [(center + 0.25 * rng.standard_normal(24)).tolist() for center in rng.standard_normal((60, 24)) for _ in range(6)]
    rows = [(i, v, 1) for i, v in enumerate(rows)]
    assert embeddings.table_shape(len(rows))[1] == 5
    want = plain.embedding_links(rows)
    found = {r.vec_id: r.n_links for r in embeddings.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert all(n <= want[i][0] for i, n in found.items())
    assert sum(found.values()) >= 0.99 * sum(n for n, _ in want.values()) > 0


def test_more_vectors_get_more_tables_of_more_planes():
    assert embeddings.table_shape(1000) < embeddings.table_shape(10**6) < embeddings.table_shape(10**9)


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 460)]
    found = {r.node: r.root for r in groups.connect(spark.createDataFrame(links, "a long, b long")).collect()}
    root = plain.components({i for link in links for i in link}, links)
    assert found == {i: r for i, r in root.items() if any(i in link and link[0] != link[1] for link in links)}


def test_empty_tables(no_documents):
    assert repeats.remove_repeats(no_documents).count() == 0
    assert minhash.near_duplicates(no_documents).count() == 0
