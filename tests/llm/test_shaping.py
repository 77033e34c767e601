import hashlib
import math
import random
import struct
from collections import Counter, defaultdict

import plain
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import chat, mixing, sharding


def test_shards_have_gapless_slots_and_growth_moves_rows_only_to_the_new_shard(documents, texts):
    rows = sharding.shard_documents(documents).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
    assert len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_have_the_smallest_weighted_draw(spark):
    weights = (1.0, 2.5, 0.5, 1.0)

    def draw(key, shard):
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        bits = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed)
        return -math.log(((bits >> 11) + 0.5) / 2**53) / weights[shard]
    rows = spark.range(-50, 500).select("id", sharding.rendezvous_shard(F.col("id"), weights).alias("shard")).collect()
    assert {r.id: r.shard for r in rows} == {r.id: min(range(4), key=lambda s: draw(r.id, s)) for r in rows}


def test_shard_weights_set_the_shares(spark):
    shard = sharding.rendezvous_shard(F.col("id"), (1, 2, 5))
    n = Counter(r[0] for r in spark.range(8000).select(shard).collect())
    assert [n[k] / 1000 for k in range(3)] == pytest.approx([1, 2, 5], rel=0.1)
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), (1, 0))


def plain_targets(sizes, weights, cap):
    targets, free = {}, set(sizes)
    while free:
        left = sum(sizes.values()) - sum(targets.values())
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > cap * sizes[s]}
        if not over:
            return targets | {s: level * weights[s] for s in free}
        targets |= {s: cap * sizes[s] for s in over}
        free -= over
    return targets


def test_water_filling_matches_repeated_redistribution(spark):
    rng = random.Random(5)
    for _ in range(6):
        sizes = {f"s{k}": rng.choice([0, 5, 5, 80, 1000, 1000]) for k in range(9)} | {"big": 3000}
        weights = {s: rng.randrange(1, 4) for s in sizes}
        table = spark.createDataFrame([(s, n, float(weights[s])) for s, n in sizes.items()],
                                      "source string, source_size long, weight double")
        found = {r.source: r.target for r in mixing.water_fill(table).collect()}
        assert found == pytest.approx(plain_targets(sizes, weights, 3))


def test_mix_takes_the_target_of_every_source(documents, texts):
    rows = mixing.mix_documents(documents).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len(plain.words(texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == len(texts) and None in target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = {r.doc_id: r.taken for r in mixing.mix_documents(documents.repartition(3)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_escaping_is_reversible_and_hides_control_strings():
    # Made-up texts out of control strings and their parts.
    rng = random.Random(6)
    parts = [*chat.CONTROL_STRINGS, *(s[1:] for s in chat.CONTROL_STRINGS), "\\", "<", "[", "a", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(8)))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(c in escaped for c in chat.CONTROL_STRINGS)
        assert chat.parse_turn(f"{chat.TURN}user{chat.BODY}{escaped}{chat.END}") == ("user", text)


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer, an edited question, and an answer that was generated again.
    events = [(1, 0, "delta", "user", "hi"), (2, 1, "delta", "assistant", "he"), (3, 1, "delta", None, "llo"),
              (4, 2, "delta", "user", "old"), (5, 2, "edit", "user", "new "), (6, 2, "delta", "user", "text"),
              (7, 3, "delta", "assistant", "bad"), (8, 4, "delta", "user", "dropped"), (9, 3, "regenerate", None, None),
              (10, 3, "delta", "assistant", "good"), (11, 4, "delta", "user", None)]
    table = spark.createDataFrame([(c, *e) for c in (1, 2) for e in events],
                                  "conv_id long, seq long, position long, kind string, role string, text string")
    rows = chat.format_chats(table.repartition(3)).where("conv_id = 2").orderBy("position").collect()
    assert [chat.parse_turn(r.rendered) for r in rows] == [
        ("user", "hi"), ("assistant", "hello"), ("user", "new text"), ("assistant", "good"), ("user", "")]
    assert [r.rendered[r.loss_start:r.loss_end] for r in rows] == ["", "hello", "", "good", ""]


def test_conversations_read_back(spark):
    # Made-up turns, with repeated and missing turn numbers.
    turns = [(1, 0, "user", "a<|end|>"), (1, 1, "assistant", "é\n"), (1, 1, "assistant", "é\n"), (2, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.conversation_digests(table).collect()}
    assert found == {1: (3, digest("user\na<|end|>\n" + "assistant\né\n\n" * 2), 4, digest("é\n" * 2)),
                     2: (1, digest("\n\n"), 0, digest(""))}
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_every_pipeline_stage_keeps_columns_and_takes_effect(spark, documents, texts, tmp_path):
    labels = [(i, int(i % 3 > 0)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[25])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, documents, str(tmp_path))
        n = out.count()
        assert n > 0, name
        if name == "shards":
            assert n == len(texts) and out.columns == [*documents.columns, "shard", "slot"]
        else:
            assert out.schema.names == documents.schema.names, name
        if name == "decontamination":
            assert 25 not in {r.doc_id for r in out.collect()}
        if name == "near_duplicates":
            assert n == len({c for _, c in plain.near_duplicates(texts, 5).values()})
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0, name


def test_pipeline_stages_tell_repeated_rows_and_null_ids_apart(spark, tmp_path):
    # Invented texts: one document three times, two without a doc_id (one text), and a single one.
    a, b, c = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(1, a, "s")] * 3 + [(None, b, "s")] * 2 + [(2, c, "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    spark.createDataFrame([(1, b)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {name: sorted(r.text for r in stage(spark, table, str(tmp_path)).collect())
             for name, stage in corpus_pipeline.STAGES if name not in ("quality", "shards")}
    assert found == {"near_duplicates": [a, b, c], "decontamination": [a, a, a, c], "mix": [a, a, a, b, b, c]}


def test_stopped_pipeline_goes_on_after_the_last_finished_stage(spark, documents, tmp_path, monkeypatch):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    ran = []

    def stage(name, works=True):
        def run(spark, docs, sf_dir):
            ran.append(name)
            if not works:
                raise RuntimeError("stopped")
            return docs.where(F.col("doc_id") % (len(ran) + 1) == 0)
        return name, run
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c", False)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c")])
    ids = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").collect()]
    assert ran == ["a", "b", "c", "c"]
    assert ids and all(i % 30 == 0 for i in ids)
