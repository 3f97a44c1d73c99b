"""The corpus pipeline over a small folder of tables made up for this test."""

import os
import random

import pytest

import corpus_pipeline
from netsift.session import fresh_folder


def test_one_row_of_each_group_stays(spark):
    prose = [" ".join(f"{word}{k}" for k in range(100)) for word in ("red", "green", "blue", "grey")]
    rows = ([(1, prose[0])] * 5 + [(2, prose[0]), (2, prose[1])]  # one id with a copied and a unique text
            + [(None, prose[2])] * 4 + [(None, prose[3]), (7, prose[3])])
    docs = spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], "doc_id long, text string, row int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text) for row in kept.collect()) == sorted(
        [(1, prose[0]), (2, prose[1]), (0, prose[2]), (7, prose[3])])


def test_each_stage_drops_what_it_should(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(0)
    syllables = ["ba", "no", "la", "mu", "ti", "ke", "sa", "do"]
    word = lambda: "".join(rng.choices(syllables, k=3))
    docs = [(k, " ".join(word() for _ in range(60))) for k in range(300)]
    # Made-up insults stand in the toxic documents.
    docs += [(k, " ".join(x for _ in range(30) for x in (word(), rng.choice(["zorgrat", "vexlump"])))) for k in range(300, 360)]
    item = " ".join(word() for _ in range(30))
    docs += [(400, docs[0][1]), (401, "12345 -- 678"), (402, docs[1][1] + " " + item), (403, None)]
    folder = fresh_folder(spark, "tables")
    spark.createDataFrame([(*d, "aa", 1) for d in docs], "doc_id long, text string, lang string, score int").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k >= 300)) for k in range(340)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in found) == list(range(300))
    texts = dict(docs)
    assert all(row.text == texts[row.doc_id] and row.n_tokens == len(row.ids) for row in found)
