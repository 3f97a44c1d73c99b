"""Language identification and toxicity on small texts made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from netsift.llm.language_id import fit_models, identify_language
from netsift.llm.toxicity import find_passages, fit_toxicity, maximal_segments

# Made-up vocabularies of two languages, and words that only toxic texts hold.
SPEECH = {"aa": ["bano", "lamu", "tibora", "kesa", "domi"], "bb": ["schrik", "wurft", "plonz", "grausch", "stelf"]}
TOXIC = ["zorgrat", "vexlump"]


def sentences(lang: str, count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(SPEECH[lang], k=20)) for _ in range(count)]


@pytest.fixture(scope="module")
def models(spark):
    rows = [(lang, text) for lang in SPEECH for text in sentences(lang, 30, 1)]
    return fit_models(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))


def identified(spark, models, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1)
    found = rows.select("n", identify_language(F.col("text"), models).alias("found")).select("n", "found.*")
    return {row.n: row for row in found.collect()}


def test_unseen_texts_get_their_language(spark, models):
    texts = sentences("aa", 20, 2) + sentences("bb", 20, 3)
    found = identified(spark, models, texts)
    assert [found[k].lang_pred for k in range(40)] == ["aa"] * 20 + ["bb"] * 20
    assert all(0.5 < row.score <= 1 and not row.rejected for row in found.values())


def test_odd_texts(spark, models):
    found = identified(spark, models, [None, "", "123 -- !?", "bano " * 200_000, "жжж щщщ ъъъ " * 30])
    assert [found[k].lang_pred for k in range(3)] == ["und"] * 3
    assert [found[k].score for k in range(3)] == [0.0] * 3
    assert [found[k].rejected for k in range(5)] == [True, True, True, False, True]
    assert found[3].lang_pred == "aa"


def test_no_labelled_text(spark):
    empty = fit_models(spark.createDataFrame([], "lang string, text string"))
    assert identified(spark, empty, ["bano lamu"])[0].lang_pred == "und"


def test_rare_words_count_in_the_mean(spark):
    # Made-up text: two common words, and many rare ones from a script with many characters.
    rare = " ".join(chr(0x4E00 + k) + chr(0x4E00 + 7 * k % 2000) for k in range(2000))
    text = "bano lamu " * 60_000 + rare
    models = fit_models(spark.createDataFrame([("aa", text)], "lang string, text string"))
    assert identified(spark, models, [text])[0].cross_entropy == pytest.approx(models.mean[0], rel=1e-3)
    assert len(models.grams[-1]) == 10 + 3 * 2000


def test_probabilities_sum_to_one(models):
    # Over all 65,536 characters that may follow a context.
    context = np.uint64(ord(" ") << 48 | ord("b") << 32 | ord("a") << 16)
    losses = models.losses(context | np.arange(1 << 16, dtype=np.uint64))
    assert np.exp(-losses.astype(float)).sum(axis=0) == pytest.approx([1, 1], abs=1e-3)


def brute_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """Maximal segments by their definition: the best one first, then those left and right of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0, 0, 0, 0), key=lambda x: (round(x[0], 9), x[1]))
    total, _, a, b = best
    if total <= 0:
        return []
    right = [(x + b, y + b, s) for x, y, s in brute_segments(scores[b:])]
    return brute_segments(scores[:a]) + [(a, b - 1, total)] + right


@pytest.mark.parametrize("seed", range(30))
def test_segments_match_their_definition(seed):
    rng = random.Random(seed)
    places = sorted(rng.sample(range(25), 8))
    weights = [rng.uniform(0.5, 3) for _ in places]
    scores = [dict(zip(places, weights)).get(k, -0.7) for k in range(25)]
    found = maximal_segments(places, weights, -0.7)
    expected = brute_segments(scores)
    assert [x[:2] for x in found] == [x[:2] for x in expected]
    assert [x[2] for x in found] == pytest.approx([x[2] for x in expected])


@pytest.fixture(scope="module")
def toxicity(spark):
    rng, docs = random.Random(4), []
    for k in range(400):
        words = rng.choices([a + b for a in SPEECH["aa"] for b in SPEECH["aa"]], k=40)
        if k % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(40), rng.choice(TOXIC))
        docs.append((k, " ".join(words), int(k % 4 == 0)))
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    labels = table.where("doc_id < 300").select("doc_id", "toxic")
    return table, fit_toxicity(table.select("doc_id", "text"), labels)


def test_held_out_texts_are_told_apart(toxicity):
    table, model = toxicity
    found = table.where("doc_id >= 300").select("toxic", find_passages(F.col("text"), model)["score"].alias("score")).collect()
    assert all((row.score >= 0.5) == bool(row.toxic) for row in found)


def test_passages_name_their_words(spark, toxicity):
    texts = [None, "", "42", "bano lamu", "Bano ZORGRAT, vexlump lamu"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select(
        "n", find_passages(F.col("text"), toxicity[1]).alias("found")).orderBy("n").collect()
    assert [len(row.found.passages) for row in rows] == [0, 0, 0, 0, 1]
    assert rows[4].found.passages[0][:2] == (1, 2)
    assert [row.found.score >= 0.5 for row in rows] == [False] * 4 + [True]


def test_near_copies_of_a_toxic_text_count_as_one(spark, toxicity):
    rng, table = random.Random(5), toxicity[0]
    # A made-up toxic text and 600 copies of it, each with one word in fifty changed.
    words = [f"{a}{b}" for a in SPEECH["aa"] for b in SPEECH["bb"]] * 2 + TOXIC * 2
    rng.shuffle(words)
    copies = [(1000 + k, " ".join(x if rng.random() > 0.02 else "bano" + rng.choice(SPEECH["aa"]) for x in words), 1)
              for k in range(600)]
    docs = table.unionByName(spark.createDataFrame(copies, table.schema))
    model = fit_toxicity(docs, docs.where("doc_id < 300 or doc_id >= 1000").select("doc_id", "toxic"))
    assert sorted(model.words.to_pylist()) == sorted(TOXIC)
    test_held_out_texts_are_told_apart((table, model))


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "zorgrat")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(find_passages(F.col("text"), model)["score"].alias("score")).first().score < 0.5
