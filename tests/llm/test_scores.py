import tracemalloc
import zlib

import numpy as np
import plain
import pytest

from reviewlens.llm import decontamination, language_model, licenses, quality
from reviewlens.llm.hashing import SPACED, split_words

PHRASES = {n.phrase: n.label for n in licenses.EXACT_NOTICES}


def held_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == 0


@pytest.mark.parametrize("block_bytes", [language_model.BLOCK_BYTES, 500])
def test_text_scores_match_plain_counts(documents, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", block_bytes)
    want = plain.word_scores(texts, lambda i: held_out(i, 10))
    scores = plain.sequence_scores(texts, lambda i: held_out(i, 10))
    rows = language_model.score_texts(documents).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3])
        assert r.score == pytest.approx(scores[r.doc_id])
        assert r.held_out == held_out(r.doc_id, 10)


def test_walk_falls_back_until_an_arc_fits():
    # N-grams by number: a b c d, ab bc cd, abc bcd, one of too few words, and the start state. cd and bcd are unknown.
    known = bytes([1, 1, 1, 1, 1, 1, 0, 1, 0, 0, 1])
    arcs = [-1, -2, -3, -4, -0.5, None, None, -0.25, None, None]
    failures = [-32, None, -8, None, None, -16]
    shorter = [10, 10, 10, 10, 1, 2, 3, 5, 6, None]
    automaton = language_model.Automaton(known, arcs, failures, shorter)
    assert automaton.walk([(0, 9, 9), (1, 4, 9), (2, 5, 7), (3, 6, 8)]) == -1 - 0.5 - 0.25 - 16 - 8 - 4
    assert automaton.walk([(0, 9, 9), (3, 6, 8)]) == -1 - 32 - 4


def test_word_pairs_help_on_held_out_texts(spark):
    text = "the cat sat on the mat and the dog lay by the door "
    table = spark.createDataFrame([(i, text * (i % 4 + 1)) for i in range(60)], "doc_id long, text string")
    assert all(r.score > r.base_score for r in language_model.score_texts(table).where("held_out").collect())


def test_contamination_matches_plain_search(spark, documents, texts):
    rows = [(1, texts[60]), (2, " ".join(texts[55].split()[:20]).upper()), (3, "one, two"), (4, None), (5, "..."),
            (10, texts[60]), (6, "ab ab ab"), (7, "nowhere in the corpus")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    want = plain.contamination(texts, rows)
    assert any(w[4] for w in want.values()) and not all(w[4] for w in want.values())
    for pass_bytes in (1 << 20, 700):
        found = benchmark_rows(decontamination.benchmark_matches(documents, benchmark, pass_bytes=pass_bytes))
        assert {i: len(hit) for i, hit in found.items()} == {i: w[1] for i, w in want.items()}
    found = decontamination.contamination(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == want
    clean = decontamination.contamination(documents, benchmark.limit(0)).collect()
    assert len(clean) == len(texts) and not any(r.contaminated for r in clean)


def test_matches_are_verbatim_and_tell_their_place_in_the_item(spark):
    # Invented texts: two distant parts of one item touch, followed by part of another item.
    one, two = [[f"{name}{k}" for k in range(80)] for name in ("one", "two")]
    text = " ".join(["before", *one[40:60], *one[5:25], *two[:15], "after"])
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(two))], "item_id long, text string")
    found = decontamination.benchmark_matches(documents, benchmark).first()
    assert list(zip(found.firsts, found.lasts, found.items, found.item_firsts)) == [
        (1, 21, "1", 40), (21, 41, "1", 5), (41, 56, "2", 0)]


def test_one_word_repeated_without_end():
    # Every window of the text equals every window of the items.
    suffixes, = decontamination.benchmark_suffixes([b"so " * 1000, b"so " * 999 + b"what"])
    words = split_words([b"so " * 200_000], decontamination.ALPHANUMERIC).hashes
    tracemalloc.start()
    at, window = decontamination.search_shard(words, suffixes)
    matches = decontamination.longest_matches(words, len(words), at, window, suffixes)
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
    assert len(at) == 200_000 - 12 and len(np.unique(window)) == 1
    assert matches[0] == (0, 1000, 0) and matches[-1][1] == 200_000
    assert all(b >= c for (_, b, _), (c, _, _) in zip(matches, matches[1:]))


def benchmark_rows(matches):
    hit = {}
    for r in matches.collect():
        hit.setdefault(r.doc_id, set()).update(k for a, b in zip(r.firsts, r.lasts) for k in range(a, b))
    return hit


def test_license_places_match_plain_search(spark):
    # Made-up notices, some of them misspelt on purpose.
    texts = dict(enumerate([
        None, "", "GNU General\nPublic License and the MIT License", "cc-by CC BY ccby cc by-sa", "mit licenses",
        "permit license", "Apache, License! apache license", "été mit license été", "x" * 5000 + " cc by", "cc by cc by by"]))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
             for r in licenses.scan_licenses(table).collect()}
    assert found == plain.licenses(texts, PHRASES)


@pytest.mark.parametrize(("text", "label", "edits"), [
    ("under the gnu genral publik license", "gpl", 2), ("apache licence", "apache", 1), ("teh mlt license", "mit", 1)])
def test_misspelt_notices_are_found(text, label, edits):  # misspelt on purpose
    *_, n_base, _, _, base, labels, score, matches = licenses.scan_text(text.encode(), licenses.EXACT_NOTICES,
                                                                        licenses.MORE_NOTICES)
    assert (n_base, base, labels) == (0, "", label)
    assert 0 < score < 1 and min(m["edits"] for m in matches) == edits


@pytest.mark.parametrize(("notice", "edits"), [("apachx license", 1), ("gnu general publik license", 1), ("mit license", 0)])
def test_every_place_in_a_long_text_is_found(notice, edits):  # misspelt on purpose
    text = f"{notice} or ".encode() * 20_000
    *_, matches = licenses.scan_text(text, licenses.EXACT_NOTICES, licenses.MORE_NOTICES)
    step = len(notice.split()) + 1
    assert [m["first_word"] for m in matches] == list(range(0, 20_000 * step, step))
    assert {m["edits"] for m in matches} == {edits}


def test_quality_finds_junk_in_held_out_texts(spark):
    # Made-up prose against made-up junk: shouting, symbols and one repeated word.
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(500)]
    rows = []
    for i in range(600):
        chosen = [words[k] for k in rng.integers(0, 500, rng.integers(5, 200))]
        junk = i % 4 == 0
        text = [" ".join(chosen), "!! ".join(chosen).upper(), " ".join(w + "&&&" for w in chosen),
                " ".join(chosen[:1] * 99)][0 if not junk else 1 + i // 4 % 3]
        rows.append((i, text, int(not junk)))
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality")
    scored = quality.score_quality(table.select("doc_id", "text"), labels).collect()
    truth = {i: q for i, _, q in rows}
    tested = [r.predicted == truth[r.doc_id] for r in scored if r.held_out and r.doc_id in truth]
    assert len(scored) == 602 and np.mean(tested) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    kept = quality.keep_good_documents(table, labels)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scored if r.predicted}
    assert kept.schema == table.schema
    one_class = quality.score_quality(table.select("doc_id", "text"), labels.where("quality = 1")).collect()
    assert len({r.score for r in one_class}) == 1


def test_quality_scores_are_posteriors_of_two_normal_densities():
    rng = np.random.default_rng(7)
    data = {0: rng.normal(0, 1, (40, 3)), 1: rng.normal(1, [1, 2, 3], (90, 3))}
    model = quality.fit_discriminant({k: (len(x), x.sum(0), x.T @ x) for k, x in data.items()}, 0.2, 1e-3)
    spread = {k: np.cov(x.T, bias=True) for k, x in data.items()}
    pooled = (40 * spread[0] + 90 * spread[1]) / 130

    def density(x, k):
        covariance = 0.8 * spread[k] + 0.2 * pooled + 1e-3 * np.eye(3)
        away = x - data[k].mean(0)
        return len(data[k]) * np.exp(-0.5 * away @ np.linalg.inv(covariance) @ away) / np.sqrt(np.linalg.det(covariance))
    points = rng.normal(0.5, 2, (50, 3))
    assert model.score(points) == pytest.approx([density(x, 1) / (density(x, 0) + density(x, 1)) for x in points])


def test_empty_tables(spark, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert language_model.score_texts(no_documents).count() == 0
    assert licenses.scan_licenses(no_documents).count() == 0
    assert quality.score_quality(no_documents, labels).count() == 0
    assert decontamination.contamination(no_documents, benchmark).count() == 0


def test_words_are_split_as_patterns_do(texts):
    data = [(t or "").encode() for t in texts.values()]
    words = split_words(data, SPACED)
    assert np.diff(words.first).tolist() == [len(plain.words(t)) for t in texts.values()]
