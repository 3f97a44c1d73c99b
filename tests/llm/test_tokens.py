"""Token ids against the libraries that define them, and exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netsift.llm.byte_bpe import PATTERN, Codec, decode, default_vocabulary_path, encode, read_vocabulary
from netsift.llm.token_files import ids_crc32, read_tokens, write_tokens
from netsift.session import fresh_folder

# Made-up texts with blanks, control strings, long runs and several scripts.
TEXTS = ["", None, "a", "  two\n\n  lines ", "don't <|endoftext|> 12,345", "x" * 900, "qzxj9Kd0" * 200, "日本語テキスト" * 30,
         "é  x\t.", "=====-----" * 40 + "   ", "🙂🙃" * 20, "It's we'LL end. ABC.", "the the the", "the the the"]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabulary(default_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_equals_the_library(spark, vocabulary):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string")
    encoded = docs.select("n", encode(F.col("text"), vocabulary).alias("ids"))
    rows = encoded.select("n", "ids", decode(F.col("ids"), vocabulary).alias("back")).orderBy("n").collect()
    assert [row.ids for row in rows] == [library.encode_ordinary(text or "") for text in TEXTS]
    assert [bytes(row.back).decode() for row in rows] == [text or "" for text in TEXTS]


def test_unknown_ids_are_an_error(vocabulary):
    with pytest.raises(ValueError):
        Codec(vocabulary).decode(pa.array([[1, 10**6]], pa.list_(pa.int32())))


def test_token_files_hold_the_ids_in_order(spark, vocabulary):
    path, tokenizer_path = fresh_folder(spark, "tokens"), default_vocabulary_path("word_bpe_49k.json")
    docs = spark.createDataFrame([(100 - k, text, "extra") for k, text in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string")
    write_tokens(docs, path, tokenizer_path, end_id=2)
    rows = read_tokens(spark, path).select("*", ids_crc32(F.col("ids")).alias("crc")).orderBy("doc_id").collect()
    library = Tokenizer.from_file(tokenizer_path)
    library.encode_special_tokens = True
    expected = [library.encode(text or "", add_special_tokens=False).ids + [2] for text in reversed(TEXTS)]
    assert [row.ids for row in rows] == expected
    assert [row.start for row in rows] == [sum(map(len, expected[:k])) for k in range(len(expected))]
    assert [row.crc for row in rows] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected]
    one = read_tokens(spark, path).where("doc_id = 100").select("n_tokens")
    assert one.first().n_tokens == 1
    assert "EqualTo(doc_id,100)" in one._jdf.queryExecution().toString()


def test_empty_table_of_documents(spark, vocabulary):
    path = fresh_folder(spark, "tokens")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, default_vocabulary_path("word_bpe_49k.json"), 2)
    assert read_tokens(spark, path).count() == 0
