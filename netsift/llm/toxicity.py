"""Toxic passages as maximum-scoring segments of word log-odds.

Labelled documents give each word its log-odds of occurring in toxic rather than clean text.
Every other word costs a little, so that a run of words scores high only where evidence
stands close together. One linear scan finds all maximal segments of a text. Extreme-value
statistics say how many such segments clean text of that length would hold by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.text import Words, letter_words, slices

#: Labelled documents that the classifier is fitted on, chosen by a hash of their ids.
MAX_LABELLED = 20_000
#: Symmetric Dirichlet prior: documents of either kind that a word is taken to be in beforehand.
PRIOR = 0.5
#: Standard errors taken off a word's log-odds, so that rare words prove nothing.
CAUTION = 3.0
#: Toxic documents that must hold a word before it counts as evidence.
MIN_DOCUMENTS = 3
#: Words of the runs by which near copies are told, and how many runs of a text are compared.
#: Those with the lowest hashes are taken, so near copies show the same ones.
RUN_WORDS = 4
RUNS = 64
#: Chance finds per clean document at which a text is as likely toxic as not.
SIGNIFICANCE = 0.01


@dataclass
class ToxicityModel:
    """Evidence words with their log-odds, the cost of other words, and extreme-value parameters."""

    words: pa.StringArray
    log_odds: np.ndarray
    cost: float
    decay: float  # lambda: chance segments thin out as exp(-decay * score)
    rate: float   # K: chance segments of score 0 and more per word


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """Distinct texts with their ``toxic`` mark for at most ``limit`` labelled ids, which are broadcast.

    A text that was copied many times is one example, toxic if any copy is.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("text").agg(F.max("toxic").alias("toxic")))


def word_runs(sample: DataFrame) -> DataFrame:
    """Up to ``RUNS`` hashed runs of ``RUN_WORDS`` words from each ``example``, those with the lowest hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = batch.slice(part.start, part.stop - part.start)
                words = letter_words(rows.column("text"))
                hashes = np.array([xxhash.xxh64_intdigest(x) for x in words.forms.to_pylist()], np.uint64)[words.codes]
                text = np.repeat(np.arange(len(rows)), words.counts)
                size = max(0, len(text) - RUN_WORDS + 1)
                runs = np.zeros(size, np.uint64)
                for k in range(RUN_WORDS):
                    runs = (runs ^ hashes[k:k + size]) * np.uint64(0x9E3779B97F4A7C15)
                    runs ^= runs >> np.uint64(32)
                whole = text[:size] == text[len(text) - size:]
                runs, text = runs[whole], text[:size][whole]
                order = np.lexsort((runs, text))
                runs, text = runs[order], text[order]
                fresh = np.ones(len(runs), bool)
                fresh[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
                runs, text = runs[fresh], text[fresh]
                lowest = np.arange(len(text)) - np.searchsorted(text, text) < RUNS
                yield pa.record_batch({"example": rows.column("example").take(pa.array(text[lowest])),
                                       "toxic": rows.column("toxic").take(pa.array(text[lowest])),
                                       "run": runs[lowest].view(np.int64)})

    return sample.select("example", "toxic", "text").mapInArrow(find, "example long, toxic int, run long")


def weigh_copies(sample: DataFrame) -> DataFrame:
    """``sample`` with a ``weight`` for each text, so that a group of near copies counts as about one text.

    The weight is one over the number of texts of the same kind that hold a typical (median) run of the text's words.
    """
    runs = word_runs(sample)
    shared = runs.groupBy("toxic", "run").agg(F.count("*").alias("texts")).where("texts > 1")
    typical = (runs.join(shared, ["toxic", "run"], "left").groupBy("example")
               .agg(F.median(F.coalesce("texts", F.lit(1))).alias("texts")).where("texts > 1"))
    return sample.join(typical, "example", "left").select(
        "text", "toxic", (1 / F.coalesce("texts", F.lit(1.0))).alias("weight"))


def count_words(sample: DataFrame) -> DataFrame:
    """Per word: clean and toxic texts that hold it, and its occurrences in them, by the texts' ``weight``.

    The empty word's row holds the number of texts and of all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = batch.slice(part.start, part.stop - part.start)
                words, toxic = letter_words(rows.column("text")), rows.column("toxic").to_numpy() == 1
                weight = rows.column("weight").to_numpy()
                forms, text = len(words.forms), np.repeat(np.arange(len(toxic)), words.counts)
                holder, held = np.divmod(np.unique(text * forms + words.codes), max(1, forms))
                columns = {"word": pa.concat_arrays([words.forms, pa.array([""])])}
                for kind, those in (("toxic", toxic), ("clean", ~toxic)):
                    own = weight * those
                    texts = np.bincount(held, own[holder], forms)
                    times = np.bincount(words.codes, own[text], forms)
                    columns[f"{kind}_texts"] = np.append(texts, own.sum())
                    columns[f"{kind}_words"] = np.append(times, times.sum())
                yield pa.record_batch(columns)

    names = ["toxic_texts", "toxic_words", "clean_texts", "clean_words"]
    return (sample.mapInArrow(count, "word string, " + ", ".join(f"{x} double" for x in names))
            .groupBy("word").agg(*[F.sum(x).alias(x) for x in names]))


def count_contexts(texts: DataFrame, listed: list[str]) -> DataFrame:
    """For each of the ``listed`` words, between how many different pairs of neighbours it occurs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                words = letter_words(batch.column("text")[part])
                wanted = pc.is_in(words.forms, value_set=pa.array(listed, pa.string())).to_numpy(zero_copy_only=False)
                at = np.flatnonzero(wanted[words.codes])
                around = np.pad(words.codes, 1, mode="wrap")
                yield pa.record_batch({"word": words.forms.take(pa.array(words.codes[at])),
                                       "before": words.forms.take(pa.array(around[at])),
                                       "after": words.forms.take(pa.array(around[at + 2]))})

    return (texts.select("text").mapInArrow(find, "word string, before string, after string").distinct()
            .groupBy("word").agg(F.count("*").alias("contexts")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on at most ``max_labelled`` labelled documents (``labels``: ``doc_id``, ``toxic``).

    Near copies of one text count as about one, and a word is in no more toxic texts than it has
    different pairs of neighbours there, so a passage that several texts share counts once too.
    Without both toxic and clean examples there is no evidence, and every text scores 0.
    """
    sample = labelled_sample(docs, labels, max_labelled).withColumn("example", F.monotonically_increasing_id()).checkpoint()
    sample = weigh_copies(sample.withColumn("toxic", F.col("toxic").cast("int"))).persist()
    counts = count_words(sample).persist()
    whole = counts.where("word = ''").first()
    model = ToxicityModel(pa.array([], pa.string()), np.zeros(0), 0.0, 1.0, 1.0)
    if whole is None or not whole.toxic_texts or not whole.clean_texts:
        return model
    log_odds = F.log((F.col("toxic_texts") + PRIOR) / (whole.toxic_texts + 2 * PRIOR)) - F.log(
        (F.col("clean_texts") + PRIOR) / (whole.clean_texts + 2 * PRIOR))
    error = F.sqrt(1 / (F.col("toxic_texts") + PRIOR) + 1 / (F.col("clean_texts") + PRIOR))
    scored = lambda words: (words.where((F.col("toxic_texts") >= MIN_DOCUMENTS) & (F.col("word") != ""))
                            .withColumn("log_odds", log_odds - CAUTION * error).where("log_odds > 0"))
    suspects = scored(counts)
    listed = [row.word for row in suspects.select("word").collect()]
    limited = suspects.join(count_contexts(sample.where("toxic = 1"), listed), "word").withColumn(
        "toxic_texts", F.least("toxic_texts", "contexts"))
    evidence = (scored(limited)
                .select("word", "log_odds", "toxic_words", "clean_words").toArrow())
    counts.unpersist()
    if not len(evidence):
        return model
    model.words = pa.concat_arrays(evidence["word"].chunks)
    model.log_odds = evidence["log_odds"].to_numpy()
    in_toxic, in_clean = evidence["toxic_words"].to_numpy(), evidence["clean_words"].to_numpy()
    model.cost = math.log1p(-min(0.5, in_toxic.sum() / whole.toxic_words))
    shares = (in_clean + PRIOR / len(in_clean)) / max(whole.clean_words, 1)
    model.decay = _decay(model.log_odds, shares, model.cost)
    by_chance = (sample.where("toxic = 0").select("weight", find_passages(F.col("text"), model).alias("found"))
                 .select("weight", F.explode("found.passages.score").alias("score"))
                 .agg(F.sum("weight"), F.sum(F.col("weight") * F.col("score"))).first())
    sample.unpersist()
    finds, total = by_chance[0] or 0.0, by_chance[1] or 0.0
    model.rate = (finds + PRIOR) * math.exp(model.decay * (total / finds if finds else 0)) / max(whole.clean_words, 1)
    return model


def _decay(scores: np.ndarray, shares: np.ndarray, cost: float) -> float:
    """The positive root of E[exp(root * score)] = 1 over the words of clean text."""
    low, high = 0.0, 50.0
    for _ in range(50):
        root = (low + high) / 2
        excess = shares @ np.expm1(root * scores) + (1 - shares.sum()) * np.expm1(root * cost)
        low, high = (low, root) if excess > 0 else (root, high)
    return max(low, 1e-3)


def maximal_segments(places: list[int], scores: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score), by one left-to-right scan.

    ``places`` are those of the words with positive ``scores``; every other word adds ``cost``,
    which is at most 0. A new segment joins an earlier one when the stretch from there on
    scores higher than either alone. Each segment links to the last one before it that starts
    at a lower running total, so that no segment is looked at twice.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, link
    total, reached = 0.0, 0
    for last, score in zip(places, scores):
        first, before = last, total + cost * (last - reached)
        total, reached = before + score, last + 1
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= total:
                break
            first, _, before, _, earlier = found[link]
            del found[link:]
            link = earlier
        found.append((first, last, before, total, link))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _passages(words: Words, model: ToxicityModel) -> list[list[tuple[int, int, float]]]:
    """The maximal segments of each text; only words with evidence are visited."""
    known = pc.fill_null(pc.index_in(words.forms, value_set=model.words), -1).to_numpy()
    evidence = np.append(model.log_odds, 0.0)[known]
    hits = np.flatnonzero(evidence[words.codes] > 0)
    found: list[list[tuple[int, int, float]]] = [[] for _ in words.counts]
    ends = np.cumsum(words.counts)
    texts = np.searchsorted(ends, hits, side="right")
    cuts = np.flatnonzero(np.diff(texts, prepend=-1, append=-1))
    for begin, end in zip(cuts[:-1], cuts[1:]):
        text, own = texts[begin], hits[begin:end]
        found[text] = maximal_segments((own - words.starts[text]).tolist(), evidence[words.codes[own]].tolist(),
                                       model.cost)
    return found


def _chance(scores: list[float], size: int, model: ToxicityModel) -> float:
    """Log of how often clean text of ``size`` words holds passages with such scores by chance."""
    surprise = np.sort(model.decay * np.array(scores) - math.log(model.rate * max(size, 1)))[::-1]
    return -max(0.0, float(np.cumsum(surprise).max())) if scores else 0.0


def find_passages(text: Column, model: ToxicityModel) -> Column:
    """A struct of a text's toxic ``passages`` and its toxicity ``score``.

    ``passages`` lists all maximal segments with their first and last word (letter runs,
    counted from 0) and score. The text's ``score``, from 0 to 1, is 0.5 where clean texts of
    that length show such evidence once in ``1 / SIGNIFICANCE`` cases. Null and empty texts and
    those without evidence words have no passages and score near 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])

    @F.arrow_udf("struct<passages array<struct<first_word long, last_word long, score double>>, score double>")
    def find(texts: pa.Array) -> pa.Array:
        done = []
        for part in slices(texts):
            words = letter_words(texts[part])
            found = _passages(words, shared.value)
            chance = np.exp([_chance([x[2] for x in each], size, shared.value)
                             for each, size in zip(found, words.counts)])
            listed = [[dict(zip(("first_word", "last_word", "score"), x)) for x in each] for each in found]
            done.append(pa.StructArray.from_arrays(
                [pa.array(listed, pa.list_(passage)), pa.array(SIGNIFICANCE / (SIGNIFICANCE + chance))],
                ["passages", "score"]))
        return pa.concat_arrays(done)

    return find(text)
