import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridepulse.llm.bpe import Vocabulary
from ridepulse.llm.packing import Index, Statistics, corpus_statistics, distinct_words, pack, term_counts, word_terms
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(PATH)


def check(docs, vocabulary, window):
    """Every token lies in exactly one piece, sequences have no gaps and only full or power-of-two lengths."""
    library = Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, vocabulary, window=window).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum((ids for _, ids, _ in sorted(pieces[i])), []) == expected
        assert {whole for *_, whole in pieces[i]} == {len(expected)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window and at & (at - 1) == 0
    return sequences


def test_odd_texts(spark, vocabulary):
    rng = random.Random(2)
    letters = "aabcdeE 's\t\n  \x1c.,!!012éßñÉΣσς中🙂́İ'"
    texts = [None, "", "  ", "a" * 9000, "ΟΔΟΣ ΟΔΟΣ. Σ", "<|endoftext|>", "X<|endoftext|>Y <|startoftext|>", "n o " * 9000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 300))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("own"))
    check(docs.repartition(3), vocabulary, 64)


def test_documents(spark, vocabulary):
    check(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet"), vocabulary, 4096)


def test_neighbours_follow_bm25():
    texts = pa.array(["red apple pie", "green apple", "blue sky above", "apple pie recipe apple", ""])
    numbers, bounds, words = distinct_words(texts)
    frequency = np.zeros(1 << 16)
    np.add.at(frequency, term_counts(numbers, bounds, words)[1], 1)
    index = Index(*term_counts(numbers, bounds, words), np.diff(bounds), Statistics(5, 12, frequency))
    assert index.neighbours(0, np.array([True, False, False, False, False])).tolist() == [3, 1, 2, 4]
    assert index.neighbours(0, np.array([True, False, False, True, False])).tolist() == [1, 2, 4]


def test_statistics_cover_the_table(spark):
    docs = spark.createDataFrame([("a b a",), ("B",), (None,)], "text string").repartition(2)
    found = corpus_statistics(docs)
    assert (found.documents, found.words) == (3, 4)
    assert found.frequency[word_terms(pa.array(["a", "b", "c"]))].tolist() == [1, 2, 0]


def test_empty_table(spark, vocabulary):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
