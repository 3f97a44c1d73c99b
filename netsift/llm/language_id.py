"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of the next character given the three before it inside a word.
The models sit in sorted arrays of packed n-grams, one array per order, shared by all
languages. A text belongs to the language with the lowest cross-entropy per character. It is
rejected when even that one lies far above what the language's own texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.text import Words, letter_words, release_memory, slices, sum_by_text

ORDER = 4
BITS = 16  # of a character in a packed n-gram
UNKNOWN = "und"
#: Characters that count as one independent observation when languages are compared.
CORRELATED = 4
#: Nats per character above the language's own mean at which a text is rejected, and the
#: number of standard deviations allowed on top, which matters for short texts.
REJECT_MARGIN = 1.5
REJECT_DEVIATIONS = 4.0


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams that predict each character of the words and their ends, with word numbers."""
    pad = " " * (ORDER - 1)
    chars = np.frombuffer((pad + pad.join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(chars < 1 << BITS, chars, chars % 65521).astype(np.uint64)
    size = len(chars) - ORDER + 1
    grams = np.zeros(size, np.uint64)
    for k in range(ORDER):
        grams = grams << np.uint64(BITS) | chars[k:k + size]
    last, before = chars[ORDER - 1:], chars[ORDER - 2:-1]
    kept = (last != 32) | (before != 32)
    number = np.cumsum((last != 32) & (before == 32)) - 1
    return grams[kept], number[kept]


def count_grams(labelled: DataFrame) -> DataFrame:
    """Count the n-grams of every text by language, from columns ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = batch.slice(part.start, part.stop - part.start)
                words = letter_words(rows.column("text"))
                if not len(words.codes):
                    continue
                langs = rows.column("lang").dictionary_encode()
                grams, number = word_grams(words.forms.to_pylist())
                found, place = np.unique(grams, return_inverse=True)
                spoken = np.repeat(langs.indices.to_numpy(), words.counts)
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    each = np.bincount(words.codes[spoken == k], minlength=len(words.forms))
                    n = np.bincount(place, each[number]).astype(np.int64)
                    yield pa.record_batch({"lang": pa.array([lang] * int((n > 0).sum()), pa.string()),
                                           "gram": found[n > 0].view(np.int64), "n": n[n > 0]})

    counted = (labelled.where("lang is not null and text is not null").select("lang", "text")
               .mapInArrow(count, "lang string, gram long, n long"))
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModels:
    """Models of several languages: per order, sorted n-grams and a column per language."""

    langs: list[str]
    grams: list[np.ndarray]      # [order - 1] -> sorted packed n-grams
    log_p: list[np.ndarray]      # interpolated log-probabilities of those n-grams
    contexts: list[np.ndarray]   # sorted contexts
    log_backoff: list[np.ndarray]
    mean: np.ndarray             # nats per character over each language's own texts
    deviation: np.ndarray

    def losses(self, grams: np.ndarray) -> np.ndarray:
        """Nats that each language's model pays for each n-gram's last character."""
        out = np.zeros((len(grams), len(self.langs)), np.float32)
        open_ = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            keys = grams[open_] & _mask(order)
            place, known = _find(self.grams[order - 1], keys)
            out[open_[known]] += self.log_p[order - 1][place[known]]
            open_, keys = open_[~known], keys[~known]
            place, known = _find(self.contexts[order - 1], keys >> np.uint64(BITS))
            out[open_[known]] += self.log_backoff[order - 1][place[known]]
        out[open_] -= BITS * np.log(2)
        return -out


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << BITS * order) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.searchsorted(table, keys)
    known = place < len(table)
    known[known] = table[place[known]] == keys[known]
    return place, known


def fit_models(labelled: DataFrame) -> LanguageModels:
    """Fit one model per language on all labelled texts (columns ``lang`` and ``text``).

    Counting runs in the tasks. The driver gets every distinct n-gram once per language, rare
    ones too: in scripts with many characters they make up much of the text. Without labelled
    text there are no languages.
    """
    counts = count_grams(labelled).toArrow()
    langs = counts["lang"].combine_chunks().dictionary_encode()
    lang = np.array(langs.dictionary.to_pylist(), object)[langs.indices.to_numpy()]
    gram = counts["gram"].to_numpy().view(np.uint64)
    return estimate(lang, gram, counts["n"].to_numpy().astype(np.float64))


def estimate(lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModels:
    """Kneser-Ney estimates from n-gram counts: lower orders count distinct left neighbours."""
    langs = sorted(set(lang.tolist()))
    counted = {ORDER: [(gram[lang == x], n[lang == x]) for x in langs]}
    for order in range(ORDER - 1, 0, -1):
        counted[order] = [tuple(np.unique(g & _mask(order), return_counts=True)) for g, _ in counted[order + 1]]
    grams, log_p, contexts, log_backoff = [], [], [], []
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([g for g, _ in counted[order]] or [np.zeros(0, np.uint64)]))
        heads = np.unique(keys >> np.uint64(BITS))
        p = np.full((len(keys), len(langs)), 2.0 ** -BITS)
        if order > 1:
            p = np.exp(log_p[-1][np.searchsorted(grams[-1], keys & _mask(order - 1))].astype(np.float64))
        backoff = np.ones((len(heads), len(langs)))
        for column, (own, times) in enumerate(counted[order]):
            once, twice = (times == 1).sum(), (times == 2).sum()
            discount = min(0.95, max(0.5, once / (once + 2 * twice))) if once else 0.75
            head = np.searchsorted(heads, own >> np.uint64(BITS))
            total = np.bincount(head, times, len(heads))
            seen = total > 0
            backoff[seen, column] = discount * np.bincount(head, minlength=len(heads))[seen] / total[seen]
            p[:, column] *= backoff[np.searchsorted(heads, keys >> np.uint64(BITS)), column]
            p[np.searchsorted(keys, own), column] += (times - discount) / total[head]
        grams.append(keys)
        log_p.append(np.log(p).astype(np.float32))
        contexts.append(heads)
        log_backoff.append(np.log(backoff).astype(np.float32))
    models = LanguageModels(langs, grams, log_p, contexts, log_backoff, np.zeros(len(langs)), np.zeros(len(langs)))
    for column, (own, times) in enumerate(counted[ORDER]):
        loss = models.losses(own)[:, column].astype(np.float64)
        models.mean[column] = np.average(loss, weights=times)
        models.deviation[column] = np.average((loss - models.mean[column]) ** 2, weights=times) ** 0.5
    return models


def _judge(models: LanguageModels, words: Words) -> pa.StructArray:
    """Language, score, cross-entropy and rejection of each text."""
    texts, langs = len(words.counts), len(models.langs)
    cost = np.zeros((len(words.forms), langs + 1))  # the last column counts characters
    if len(words.forms):
        grams, number = word_grams(words.forms.to_pylist())
        for column, loss in enumerate(models.losses(grams).T):
            cost[:, column] = np.bincount(number, loss, len(words.forms))
        cost[:, -1] = np.bincount(number, minlength=len(words.forms))
    total = sum_by_text(cost[words.codes], words.counts)
    size = total[:, -1]
    known = (size > 0) & (langs > 0)
    if not known.any():
        return _verdicts([UNKNOWN] * texts, np.zeros(texts), pa.nulls(texts, pa.float64()), np.ones(texts, bool))
    entropy = total[:, :-1] / np.maximum(size, 1)[:, None]
    best = entropy.argmin(axis=1)
    lowest = entropy[np.arange(texts), best]
    odds = np.exp(-(entropy - lowest[:, None]) * (size / CORRELATED)[:, None]).sum(axis=1)
    limit = (models.mean[best] + REJECT_MARGIN
             + REJECT_DEVIATIONS * models.deviation[best] * np.sqrt(CORRELATED / np.maximum(size, 1)))
    return _verdicts([models.langs[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, 1 / odds, 0.0),
                     pa.array(lowest, pa.float64(), mask=~known), ~known | (lowest > limit))


def _verdicts(langs: list[str], score: np.ndarray, entropy: pa.Array, rejected: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score), entropy, pa.array(rejected)],
                                      ["lang_pred", "score", "cross_entropy", "rejected"])


def identify_language(text: Column, models: LanguageModels) -> Column:
    """A struct of ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each text.

    Whole texts count. A null text, one without letters, or any text when no language was
    learned gets ``und``, score 0, no cross-entropy, and is rejected. Of languages that tie,
    the first in alphabetical order wins. The score, from 0 to 1, is the language's share of
    the likelihood.
    """
    shared = SparkSession.active().sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang_pred string, score double, cross_entropy double, rejected boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        found = [_judge(shared.value, letter_words(texts[part])) for part in slices(texts, 2_000_000)]
        release_memory()
        return pa.concat_arrays(found)

    return judge(text)
