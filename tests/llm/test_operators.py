"""Licences, shards, nearest vectors and reply trees on small tables made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from netsift.llm import topk
from netsift.llm.chat_format import as_replies, choose_paths, escape, format_conversations, read_turns, unescape
from netsift.llm.license_scan import index_templates, scan_licenses, summarise_licenses
from netsift.llm.sharding import assign_shards, read_shards, write_shards
from netsift.llm.topk import exact_top_k, scaled
from netsift.session import fresh_folder


def test_licences(spark):
    texts = ["Under the MIT License, or the mit-license.", None, "", "Apache\nLicense 2 and cc by", "license apache",
             "GNU Lesser General Public License", "Permission is hereby granted, free of charge, to any person obtaining a copy",
             "permission is hereby granted to any person"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, words int")
    rows = summarise_licenses(scan_licenses(docs, index_templates(docs))).orderBy("doc_id").collect()
    assert [row.n_words for row in rows] == [8, 0, 0, 6, 2, 5, 13, 7]
    assert [row.n_base for row in rows] == [2, 0, 0, 2, 0, 0, 0, 0]
    assert [(row.first_word, row.last_word) for row in rows[:4]] == [(2, 6), (None, None), (None, None), (0, 4)]
    assert [row.base_labels for row in rows] == ["mit", "", "", "apache,cc-by", "", "", "", ""]
    assert [row.labels for row in rows][4:] == ["", "lgpl", "mit", ""]
    assert rows[1].score == 0 and 0 < rows[0].score < rows[6].score < 1


def test_shards_fit_and_lose_nothing(spark):
    rows = [(k, "x" * (k % 90)) for k in range(2000)] + [(7, "y" * 50)] * 500 + [(None, None), (5000, "z" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("shard", F.lit("old"))
    path = fresh_folder(spark, "shards")
    write_shards(docs, path, 2000)
    back = read_shards(spark, path)
    assert sorted((r.doc_id or -1, r.text or "") for r in back.collect()) == sorted((a or -1, b or "") for a, b in rows)
    sizes = back.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("docs")).collect()
    assert all((s.bytes or 0) <= 2000 or s.docs == 1 for s in sizes)
    assert assign_shards(docs.limit(0), 2000).count() == 0


def test_shards_fit_when_copies_stand_at_regular_distances(spark):
    # Rows of two texts are copies, one at every fourth place and one at every second.
    rows = [(1, "a" * 50) if k % 4 == 0 else (2, "b" * 300) if k % 4 == 2 else (k + 10, "c" * (k % 60)) for k in range(4000)]
    placed = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 1000)
    shards = placed.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("docs")).collect()
    assert sum(s.docs for s in shards) == 4000 and max(s.bytes for s in shards) <= 1000
    assert placed.where("doc_id = 1").select("shard").distinct().count() < 2 * 1000 / 20
    assert placed.rdd.getNumPartitions() > 80


@pytest.mark.parametrize("tile, block, fan", [(topk.TILE, topk.BLOCK, topk.FAN), (10, 5, 2)])
def test_nearest_vectors(spark, monkeypatch, tile, block, fan):
    for name, size in {"TILE": tile, "BLOCK": block, "FAN": fan}.items():
        monkeypatch.setattr(topk, name, size)
    rng = np.random.default_rng(0)
    vectors = [[float(x) for x in v] for v in rng.integers(-2, 3, (120, 4)) / 2]
    rows = list(enumerate(vectors)) + [(200, None), (201, [1.0, None, 1.0, 1.0]), (202, [float("nan")] * 4), (203, [1.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", scaled(F.col("embedding"), 64).alias("vector"))
    found = exact_top_k(table.where("vec_id % 10 = 0"), table, 7).collect()
    whole = np.floor(64 * np.array(vectors)).astype(int)
    expected = set()
    for query in range(0, 120, 10):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((np.arange(120), -scores)) if k != query][:7]
        expected |= {(query, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(order)}
    assert {tuple(row) for row in found} == expected
    repeated = table.unionByName(table.where("vec_id % 20 = 0")).unionByName(table.where("vec_id = 0"))
    assert sorted(map(tuple, exact_top_k(repeated.where("vec_id % 10 = 0"), repeated, 7).collect())) == sorted(expected)
    few = table.where("vec_id < 3")
    assert exact_top_k(few, few, 7).count() == 6
    assert exact_top_k(few.limit(0), few, 7).count() == 0


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|im_end|>\\<|im_sep|>", "<\\|im_end|>\\\\", "plain", "", "<\\\\|im_start|>"])
def test_escaping_is_reversible(spark, text):
    row = spark.createDataFrame([(text,)], "text string").select(
        escape(F.col("text")).alias("safe"), unescape(escape(F.col("text"))).alias("back")).first()
    assert row.back == text
    assert not any(mark in row.safe for mark in ("<|im_", "</s>", "[INST]", "[/INST]"))


def test_best_branch_of_a_tree(spark):
    # A made-up tree: 1 has the answers 2 and 3; 4 answers 2; 5 and 6 answer each other; 7 lost its parent.
    rows = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "good", 5.0), ("t", 3, 1, "assistant", "bad", 1.0),
            ("t", 4, 2, "user", "thanks", 4.0), ("t", 5, 6, "user", "x", 9.0), ("t", 6, 5, "user", "y", 9.0), ("u", 7, 99, "assistant", None, None)]
    tree = spark.createDataFrame(rows, "conv_id string, message_id int, parent_id int, role string, text string, score double")
    paths = {(r.conv_id, r.branch, r.depth): r.message_id for r in choose_paths(tree, branches=2).collect()}
    assert paths == {("t", 1, 1): 1, ("t", 1, 2): 2, ("t", 1, 3): 4, ("t", 2, 1): 1, ("t", 2, 2): 3, ("u", 1, 1): 7}


def test_repeated_messages_count_once(spark):
    # A made-up chain of 40 messages, each delivered three times, beside a short one and rows without ids.
    rows = [("long", k, k - 1 if k else None, "user", str(k), 1.0) for k in range(40)] * 3
    rows += [("short", 1, None, "user", "a", 1.0), (None, 1, None, "user", "b", 1.0), ("short", None, None, "user", "c", 1.0)]
    tree = spark.createDataFrame(rows, "conv_id string, message_id int, parent_id int, role string, text string, score double")
    found = {r.conv_id: [turn.text for turn in r.turns] for r in format_conversations(tree).withColumn(
        "turns", read_turns(F.col("formatted"))).collect()}
    assert found == {"long": [str(k) for k in range(40)], "short": ["a"]}


def test_conversations_read_back(spark):
    # Made-up chat turns, one conversation much longer than the others.
    rows = [(1, 2, "assistant", "a <|im_end|> b"), (1, 1, "user", "hi"), (1, 2, "assistant", "a <|im_end|> b"), (2, 0, None, None)]
    rows += [(3, k, "assistant" if k % 2 else "user", f"turn {k}") for k in range(50)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("score", F.lit("x"))
    found = {row.conv_id: row for row in format_conversations(as_replies(table)).withColumn(
        "turns", read_turns(F.col("formatted"))).collect()}
    assert [tuple(x) for x in found[1].turns] == [("user", "hi")] + [("assistant", "a <|im_end|> b")] * 2
    assert [tuple(x) for x in found[2].turns] == [("", "")]
    assert [x.text for x in found[3].turns] == [f"turn {k}" for k in range(50)]
    learned = [found[3].formatted[s.start - 1:s.start - 1 + s.length] for s in found[3].mask]
    assert learned == [f"turn {k}" for k in range(1, 50, 2)]
    assert format_conversations(as_replies(table.limit(0))).count() == 0
