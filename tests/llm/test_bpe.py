import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridepulse.llm.bpe import Vocabulary, with_text, with_tokens
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(PATH)


def check(spark, vocabulary, texts):
    library = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids0", F.lit("own"))
    tokens = with_tokens(docs, vocabulary)
    decoded = with_text(tokens, vocabulary).orderBy("doc_id").collect()
    for row, text in zip(decoded, texts, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.text == library.decode(expected, skip_special_tokens=False) == (text or "")


def test_odd_texts_match_the_library(spark, vocabulary):
    rng = random.Random(1)
    letters = "aaabcdeE 's\t\n  .,!!0123éßñ中文🙂́  '"
    texts = [None, "", " ", "\n\n  x", "a" * 30_000, "aaa aaaa aaaaa", "<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endo"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(400)]
    check(spark, vocabulary, texts)


def test_documents_match_the_library(spark, vocabulary):
    rows = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("text").collect()
    check(spark, vocabulary, [r.text for r in rows])


def test_lists_that_are_no_text(spark, vocabulary):
    half = Tokenizer.from_file(PATH).encode("🙂", add_special_tokens=False).ids[:1]
    tokens = spark.createDataFrame([(1, half), (2, None), (3, [])], "doc_id long, ids array<int>")
    found = {r.doc_id: r.text for r in with_text(tokens, vocabulary).collect()}
    assert found == {1: "�", 2: "", 3: ""}


def test_empty_table(spark, vocabulary):
    assert with_text(with_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary), vocabulary).count() == 0
