import os
import random

import pytest
from pyspark.sql import functions as F

from ridepulse.llm.token_counts import Pieces, count_pieces, count_tokens
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def brute_force(word, scores):
    """Best segmentation by trying every piece at every place: (score, tokens)."""
    unknown = min(scores.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        found = []
        for start in range(end):
            piece = word[start:end]
            if piece in scores:
                found.append((best[start][0] + scores[piece], best[start][1] + 1))
            elif len(piece) == 1:
                found.append((best[start][0] + unknown, best[start][1] + len(piece.encode())))
        best.append(max(found, key=lambda f: f[0]))
    return best[-1]


def test_matches_brute_force():
    rng = random.Random(1)
    # scores without ties, so that there is one best segmentation
    scores = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 5))): -rng.random() * 9 for _ in range(60)}
    words = {"".join(rng.choice("abcéxß中🙂") for _ in range(rng.randint(1, 14))) for _ in range(3000)} | {"a" * 3000, "a"}
    words = sorted(words, key=hash)
    assert count_pieces(words, Pieces.of(scores)).tolist() == [brute_force(w, scores)[1] for w in words]
    assert count_pieces([], Pieces.of(scores)).tolist() == []


@pytest.fixture(scope="module")
def pieces():
    return Pieces.read(PATH)


def test_counts_add_up_by_word(spark, pieces):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").withColumn("n_words", F.lit("own"))
    for r in count_tokens(docs, pieces).join(docs.select("doc_id", "text"), "doc_id").limit(20).collect():
        words = r.text.split()
        own = dict(zip(sorted(set(words)), count_pieces(["▁" + w for w in sorted(set(words))], pieces).tolist()))
        assert (r.n_words, r.n_tokens) == (len(words), sum(own[w] for w in words))


def test_odd_rows(spark, pieces):
    rows = [(None, "the"), (1, None), (1, None), (2, " \n"), (3, "the the"), (4, "x" * 20_000)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), pieces).collect()
    assert [tuple(r) for r in found[:5]] == [(None, 1, 1), (1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 2, 2)]
    assert found[5].n_tokens > 1000
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), pieces).count() == 0
