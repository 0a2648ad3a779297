"""Token counts of documents under a unigram vocabulary, without writing the tokens.

Each word, with a mark for the space before it, is segmented into the pieces of highest
total score.  The distinct words of a slice of texts form a trie.  Going down it one
character at a time, the best score and its number of tokens are worked out once per node,
so words that begin alike share that work; the counts at their last nodes are stored.

Scores follow Zipf's law over the order of the pieces in the vocabulary file.  A character
that no piece covers counts as its UTF-8 bytes.  Null and blank texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.flat import mix, text_slices
from ridepulse.llm.packing import distinct_words

SPACE_MARK = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


@dataclass
class Pieces:
    """Hashes of the pieces in ascending order, with their scores."""

    hashes: np.ndarray
    scores: np.ndarray
    longest: int
    unknown: float
    seen: np.ndarray  # a bit map that rules out most other strings

    @classmethod
    def of(cls, pieces: dict[str, float]) -> Pieces:
        hashes = np.array([_hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[mix(hashes) >> np.uint64(64 - _FILTER_BITS)] = True
        scores = np.array(list(pieces.values()))
        return cls(hashes[order], scores[order], max(map(len, pieces)), scores.min() - 10, seen)

    @classmethod
    def read(cls, path: str) -> Pieces:
        """Pieces of a sentencepiece file, scored by their order."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = [
            model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        return cls.of({p: -float(np.log(rank + 2)) for rank, p in enumerate(normal)})

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Scores of strings; minus infinity for what is no piece."""
        out = np.full(hashes.shape, -np.inf)
        maybe = np.nonzero(self.seen[mix(hashes) >> np.uint64(64 - _FILTER_BITS)])
        asked = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == asked, self.scores[at], -np.inf)
        return out


def _hash(piece: str) -> int:
    total = 0
    for c in piece:
        total = (total * int(_BASE) + ord(c) + 1) & (1 << 64) - 1
    return total


def count_pieces(words: list[str], pieces: Pieces) -> np.ndarray:
    """Tokens of each of these distinct words in its best segmentation."""
    order = sorted(range(len(words)), key=words.__getitem__)
    length = np.array([len(words[k]) for k in order], np.int64)
    start = np.cumsum(length) - length
    letters = np.frombuffer("".join(words[k] for k in order).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    shared = _shared_prefixes(letters, start, length)
    out = np.zeros(len(words), np.int64)
    width = pieces.longest
    # per node of the current depth: score and tokens of its last `width` ancestors, hashes of the last letters
    score = np.full((1, width), -np.inf)
    score[0, 0] = 0
    tokens = np.zeros((1, width), np.int32)
    suffix = np.zeros((1, width), np.uint64)
    node = np.zeros(len(words), np.int64)
    alive = np.arange(len(words))
    for depth in range(int(length.max(initial=0))):
        alive = alive[length[alive] > depth]
        # a node is new where a word leaves the one before it; else both share it
        new = shared[alive] <= depth
        parent = node[alive[new]]
        letter = letters[start[alive[new]] + depth]
        shifted = np.concatenate([np.zeros((len(parent), 1), np.uint64), suffix[parent, :-1]], 1)
        suffix = shifted * _BASE + letter[:, None] + np.uint64(1)
        gain = pieces.look_up(suffix)
        alone = gain[:, 0] == -np.inf
        gain[alone, 0] = pieces.unknown
        total = score[parent] + gain
        best = np.argmax(total, 1)
        rows = np.arange(len(parent))
        size = np.where(alone & (best == 0), 1 + (letter > 0x7F) + (letter > 0x7FF) + (letter > 0xFFFF), 1)
        count = tokens[parent, best] + size
        score = np.concatenate([total[rows, best][:, None], score[parent, :-1]], 1)
        tokens = np.concatenate([count[:, None].astype(np.int32), tokens[parent, :-1]], 1)
        node[alive] = np.cumsum(new) - 1
        last = alive[length[alive] == depth + 1]
        out[last] = tokens[node[last], 0]
    counts = np.zeros(len(words), np.int64)
    counts[order] = out
    return counts


def _shared_prefixes(letters: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Letters that each word has in common with the word before it; -1 for the first."""
    out = np.full(len(start), -1)
    open_words = np.arange(1, len(start))
    depth = 0
    while len(open_words):
        before = open_words - 1
        more = (length[open_words] > depth) & (length[before] > depth)
        same = more.copy()
        same[more] = letters[start[open_words[more]] + depth] == letters[start[before[more]] + depth]
        out[open_words[~same]] = depth
        open_words = open_words[same]
        depth += 1
    return out


def count_tokens(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``n_tokens``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                numbers, bounds, words = distinct_words(rows.column("text"))
                counts = count_pieces([SPACE_MARK + w for w in words.to_pylist()], pieces)
                total = np.concatenate([[0], np.cumsum(counts[numbers])])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(total))], ["doc_id", "n_words", "n_tokens"]
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_tokens long")
