import os
import random
import tracemalloc

import pytest
import tiktoken

from ridepulse.llm.bpe import WORDS
from ridepulse.llm.rank_queue import RankQueue, Ranks, with_rank_tokens, with_token_bytes
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def ranks():
    return Ranks.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def library(ranks):
    return tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks.of, special_tokens={})


def check(spark, ranks, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = with_token_bytes(with_rank_tokens(docs, ranks), ranks).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library(ranks).encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_odd_texts_match_the_library(spark, ranks):
    rng = random.Random(1)
    letters = "aaabcdeE 's\t\n  .,!!0123éßñ中文🙂́  '"
    texts = [None, "", " ", "\n\n  x", "ab" * 20_000, "aaa aaaa aaaaa", "<|endoftext|>", "don't I'LL"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(400)]
    check(spark, ranks, texts)


def test_documents_match_the_library(spark, ranks):
    rows = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("text").collect()
    check(spark, ranks, [r.text for r in rows])


def test_lowest_rank_first_even_if_it_appears_late():
    # joining b and c makes "bc", which then joins a before the other pair of b and c may
    tokens = [b"a", b"b", b"c", b"abc", b"bc", b"cb"]
    ranks = Ranks({t: k for k, t in enumerate(tokens)})
    word = b"abcbc" * 3
    own = tiktoken.Encoding("small", pat_str=r"\w+", mergeable_ranks=ranks.of, special_tokens={})
    queue = RankQueue(ranks)
    assert queue.encode(word) == own.encode_ordinary(word.decode()) == queue.encode(word)


def test_queue_grows_with_the_word_not_with_the_vocabulary():
    ranks = Ranks({b"a": 0, b"b": 1, b"ab": 3_000_000})
    tracemalloc.start()
    assert RankQueue(ranks).encode(b"abba") == [3_000_000, 1, 0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000


def test_existing_columns_and_empty_lists(spark, ranks):
    docs = spark.createDataFrame([("x", 1, "a b")], "ids string, decoded int, text string")
    tokens = with_rank_tokens(docs, ranks)
    assert tokens.columns == ["decoded", "ids"] and with_token_bytes(tokens, ranks).first().decoded == b"a b"
    lists = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert {bytes(r.decoded) for r in with_token_bytes(lists, ranks).collect()} == {b""}
    assert with_rank_tokens(docs.limit(0), ranks).count() == 0
