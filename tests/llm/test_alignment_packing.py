"""Token alignment, packing and word divergence against plain versions of each."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from netsift.llm.alignment import align_tokens, rate_links
from netsift.llm.byte_bpe import default_vocabulary_path
from netsift.llm.byte_level import LONG_BLANK, ByteLevelTokenizer, byte_letters
from netsift.llm.divergence import compare_sources
from netsift.llm.packing import harmonic_cuts, pack_documents

# Made-up texts with control strings, odd blanks, several scripts, copies and a long one.
TEXTS = ["", None, "a", "  two\n\n  lines ", "don't <|endoftext|> </s> 12,345", "x" * 900, "日本語テキスト" * 30, "a▁b",
         "é  x\t.", "🙂🙃" * 20, "It's we'LL end. ABC.", "the the the", "the the the", " ", "\x00\x01 odd",
         "The quick brown fox jumps over the lazy dog, twice. " * 300]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return SimpleNamespace(bytes=default_vocabulary_path("byte_bpe_50k.json"),
                           pieces=default_vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(files):
    tokenizer = Tokenizer.from_file(files.bytes)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def plain_alignment(text, library, tokenizer_bytes, pieces):
    """Ids of both tokenizers, groups, and all pairs of overlapping tokens, by comparing every token with every other."""
    if not text:
        return [], [], "", []
    a, b = library(" " + text), pieces.encode(text)

    def spans(tokens):
        ends = [sum(map(len, tokens[:n + 1])) for n in range(len(tokens))]
        return [(end - len(token), end) for token, end in zip(tokens, ends)]

    a_bytes = [tokenizer_bytes[n] for n in a]
    b_bytes = [bytes([int(pieces.id_to_piece(n)[3:5], 16)]) if pieces.is_byte(n) else
               pieces.id_to_piece(n).replace("▁", " ").encode() for n in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], "", []
    a_spans, b_spans = spans(a_bytes), spans(b_bytes)
    links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, u) in zip(b, b_spans) if max(s, t) < min(e, u)]
    groups, start = [], 0
    for cut in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
        groups.append("|".join(",".join(str(n) for n, (s, e) in zip(ids, each) if start <= s and e <= cut)
                               for ids, each in ((a, a_spans), (b, b_spans))))
        start = cut
    return a, b, ";".join(groups), links


@pytest.mark.parametrize("held", [1 << 20, 20, 0])
def test_alignment_equals_a_comparison_of_all_tokens(spark, files, library, held):
    texts = [text if text is None or len(text) < 2000 else text[:2500] for text in TEXTS]
    with open(files.bytes, encoding="utf-8") as file:
        token_bytes = ByteLevelTokenizer(file.read()).token_bytes
    pieces = SentencePieceProcessor(model_file=files.pieces)
    expected = [plain_alignment(text, library, token_bytes, pieces) for text in texts]
    docs = Counter(pair for *_, links in expected for pair in set(links))
    most = defaultdict(int)
    for (a, _), count in docs.items():
        most[a] = max(most[a], count)

    rows = spark.createDataFrame([(n, text, 0) for n, text in enumerate(texts)], "doc_id long, text string, pairs int")
    aligned = align_tokens(rows, files.bytes, files.pieces).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = rate_links(aligned, held).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.groups, r.n_links) for r in found] == [
        (len(a), len(b), groups, len(links)) for a, b, groups, links in expected]
    assert [r.n_groups for r in found] == [len(groups.split(";")) if groups else 0 for _, _, groups, _ in expected]
    assert [r.count_sum for r in found] == [sum(docs[pair] for pair in links) for *_, links in expected]
    assert [r.n_best for r in found] == [sum(docs[pair] == most[pair[0]] for pair in links) for *_, links in expected]
    digests = align_tokens(rows, files.bytes, files.pieces, digest=True).orderBy("doc_id").collect()
    assert [r.groups for r in digests] == [
        hashlib.sha256(groups.encode()).hexdigest() if groups else "" for _, _, groups, _ in expected]


def test_alignment_of_a_long_text_links_every_stretch(spark, files):
    docs = spark.createDataFrame([(1, TEXTS[-1]), (1, TEXTS[-1])], "doc_id long, text string")
    for row in align_tokens(docs, files.bytes, files.pieces).collect():
        assert row.n_a > 2000 and row.n_links == row.n_a + row.n_b - row.n_groups == sum(row.times)


def test_alignment_of_an_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align_tokens(docs, files.bytes, files.pieces).withColumn("row", F.monotonically_increasing_id())
    assert rate_links(aligned).collect() == []


def test_byte_level_ids_equal_the_library(files, library):
    with open(files.bytes, encoding="utf-8") as file:
        tokenizer = ByteLevelTokenizer(file.read())
    for text in [*filter(None, TEXTS), "x" + "\n" * LONG_BLANK + " y"]:
        assert tokenizer.encode(text) == library(text)
    assert sorted(byte_letters().values()) == list(range(256))


def test_packing_places_every_token_once(spark, files, library):
    texts = TEXTS * 3 + [f"{n} short" for n in range(400)]
    docs = spark.createDataFrame([(n, text, 5) for n, text in enumerate(texts)], "doc_id long, text string, start int")
    pieces = pack_documents(docs.repartition(3), files.bytes).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert piece.ids
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for number, text in enumerate(texts):
        ids = []
        for piece in sorted(by_doc[number], key=lambda piece: piece.start):
            assert piece.start == len(ids)
            ids += piece.ids
        assert ids == library(text or "") + [0] and {piece.doc_tokens for piece in by_doc[number]} == {len(ids)}
    padded = 0
    for sequence in by_sequence.values():
        length = 0
        for piece in sorted(sequence, key=lambda piece: piece.offset):
            assert piece.offset == length
            length += len(piece.ids)
        assert length <= 1024
        padded += 0 if length & length - 1 == 0 else 1024 - length
    assert padded < 0.02 * sum(len(piece.ids) for piece in pieces)


def test_packing_an_empty_table(spark, files):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), files.bytes).collect() == []


def test_harmonic_cuts_fill_their_places():
    cuts = harmonic_cuts(1024)
    for length in range(1024):
        sizes = cuts.sizes[cuts.starts[length]:cuts.starts[length + 1]].tolist()
        assert sum(sizes) == length and all(size > 0 for size in sizes)
        assert all(1024 // size * size >= 1024 * (1 - 1 / 64) - 32 for size in sizes if size >= 32)


def plain_divergence(rows, min_docs, top):
    """The comparison by exact whole numbers, one word at a time."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in [[value or "" for value in row] for row in rows]:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = [re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in words]
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    found = set()
    for lang in docs:
        kept = sorted((word for word, number in docs[lang].items() if number >= min_docs), key=str.encode)
        groups = {source: counts[lang, source] for other, source in counts if other == lang}

        def shares(count):
            total = sum(count[word] for word in kept)
            return {word: 1 + 10**9 * (count[word] + 2) // (total + 2 * len(kept)) for word in kept}

        usual, own = shares(sum(groups.values(), Counter())), {source: shares(count) for source, count in groups.items()}
        for source in groups:
            pairs = [(-sum((p - q)**2 // (p + q) for p, q in zip(own[source].values(), own[other].values())), other.encode())
                     for other in groups if other != source]
            terms = [(-((own[source][word] - usual[word])**2 // (own[source][word] + usual[word])), word.encode())
                     for word in kept if groups[source][word] and own[source][word] > usual[word]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)}
    return found


@pytest.mark.parametrize("min_docs,block_cells", [(2, 1 << 18), (2, 8), (50, 1 << 18)])
def test_divergence_equals_exact_arithmetic(spark, monkeypatch, min_docs, block_cells):
    # Made-up rows: null and empty columns, a source without words, copies, ties, words cut by every kind of separator.
    rows = [("en", "a", "The cat, the dog_and THE bird"), ("en", "b", "the cat the fish"), ("en", "b", "the cat the fish"),
            ("en", None, "Dog dog bird Été été 猫 猫"), ("en", "", "123 456"), ("en", "c", None), ("de", "a", "die Katze\0die Katze"),
            ("de", "b", "katze die été"), ("fr", "a", "seul"), (None, "a", "rien de rien"), (None, None, "rien"), ("en", "a", "猫 cat")]
    monkeypatch.setattr("netsift.llm.divergence.BLOCK_CELLS", block_cells)
    docs = spark.createDataFrame([(*row, n) for n, row in enumerate(rows)], "lang string, source string, text string, words long")
    found = [tuple(row) for row in compare_sources(docs, min_docs, 3).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, min_docs, 3)


def test_divergence_of_an_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
