"""Words grouped with their spelling variants.

Two words are near if one inserted, deleted or replaced character turns one into the other.
A word's form is its near word that occurs most often, if that is clearly more often than
the word itself; forms lead from a misspelling to its root.

Near words are found by walking a trie of all words that is held as a table of edges:

1. Every prefix that ends a word or goes on in several ways is a node.  An edge leads to the
   next such prefix and has the characters between them as its label.
2. A state is a word, what is left of it, a node, and whether an edit was made.  At each node
   of its own path a word may replace or skip one character; replacing leads to the edges
   with greater characters only, since the other word finds the rest.  No word needs to
   insert one: the longer word skips it.
3. States that made their edit follow the edge that spells what is left.  Each round joins
   all states with the edges once; a state that ends where a word ends has found a neighbour.

Rounds are as many as nodes on the longest path, however long the words are.  Prefixes are
told apart by 64-bit hashes.  Null words are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.bpe import spread
from ridepulse.llm.flat import mix
from ridepulse.llm.store import stored

_BASE = 0x9E3779B97F4A7C15


def frequent_words(counts: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: the words of enough characters that occur often enough.

    Several rows of ``counts(word, n)`` may hold parts of a word's count.
    """
    long_enough = counts.where(F.char_length("word") >= min_letters)
    return long_enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


# --- the trie ------------------------------------------------------------------


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every prefix of every word as its length, its hash and the code of the character that follows."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        lengths = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        powers = np.cumprod(np.full(lengths.max(initial=0) + 1, _BASE, np.uint64))
        place = spread(np.zeros(len(words), np.int64), lengths)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + 1) * powers[place])])
        starts = np.cumsum(lengths) - lengths
        rows = np.repeat(np.arange(len(words)), lengths + 1)
        depth = spread(np.zeros(len(words), np.int64), lengths + 1)
        node = sums[starts[rows] + depth] - sums[starts[rows]]
        letters = np.insert(codes, starts + lengths, 0)
        arrays = [depth.astype(np.int32), node.view(np.int64), letters.astype(np.int32)]
        yield pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(rows)) for c in batch.columns), *map(pa.array, arrays)], ["word", "n", "depth", "node", "letter"]
        )


def _letter(text: Column | str, place: int = 1) -> Column:
    """The code of a character; 0 beyond the end."""
    return F.ascii(F.substring(text, place, 1))


def _after(text: str, n: Column | int) -> Column:
    """The text without its first ``n`` characters."""
    return F.col(text).substr((F.lit(n) if isinstance(n, int) else n) + 1, F.char_length(text))


def word_steps(words: DataFrame) -> DataFrame:
    """Each word's way through the trie: a row per ``node`` with its ``depth`` and those of the next.

    The last row of a word has no next node.
    """
    prefixes = words.select("word", "n").mapInArrow(_prefixes, "word string, n long, depth int, node long, letter int")
    ways = prefixes.groupBy("node").agg(F.min("letter").alias("least"), F.max("letter").alias("most"), F.min("depth").alias("level"))
    # stored, so that the join below may split the rows of prefixes that most words share
    nodes = stored(ways.where("least = 0 OR least != most OR level = 0").select("node"), "trie_nodes")
    way = Window.partitionBy("word").orderBy("depth")
    steps = prefixes.drop("letter").join(nodes, "node")
    return steps.select("word", "n", "depth", "node", F.lead("depth").over(way).alias("next_depth"), F.lead("node").over(way).alias("child"))


def trie_edges(steps: DataFrame) -> DataFrame:
    """Edges ``node``, ``label``, ``child``, once for each pair of letters that they can spell.

    ``letter`` is the label's first; ``second`` follows it in the label or, after a label of
    one letter, at the child.  Where a word ends, an edge without letters names it as ``other``.
    """
    label = F.col("word").substr(F.col("depth") + 1, F.col("next_depth") - F.col("depth"))
    inner = steps.where("child IS NOT NULL").select("node", label.alias("label"), "child").distinct()
    inner = stored(inner.withColumn("letter", _letter("label")), "trie_labels")
    zero = F.lit(0)
    ends = steps.where("child IS NULL").select(
        "node", zero.alias("letter"), zero.alias("second"), F.lit("").alias("label"), F.col("word").alias("other"), F.col("n").alias("other_n")
    )
    going_on = inner.select("node", "letter").union(ends.select("node", "letter"))
    going_on = going_on.select(F.col("node").alias("child"), F.col("letter").alias("second"))
    short = F.char_length("label") == 1
    spelled = inner.where(short).join(going_on, "child").unionByName(inner.where(~short).withColumn("second", _letter("label", 2)))
    return spelled.unionByName(ends, allowMissingColumns=True)


# --- the walk --------------------------------------------------------------------


def _first_states(steps: DataFrame, edges: DataFrame) -> DataFrame:
    """States after the one edit, made at any node of a word's own path."""
    own = steps.select("word", "n", "node", _after("word", F.col("depth")).alias("rest")).where("rest != ''")
    # of equal characters in a row, only the last is skipped
    skipped = own.where(_letter("rest") != _letter("rest", 2)).select("word", "n", "node", _after("rest", 1).alias("left"))
    same_end = _after("label", 1) == F.col("rest").substr(F.lit(2), F.char_length("label") - 1)
    replaced = own.withColumn("second", _letter("rest", 2)).join(edges.drop("other", "other_n"), ["node", "second"])
    replaced = replaced.where((F.col("letter") > _letter("rest")) & same_end)
    return skipped.union(replaced.select("word", "n", F.col("child").alias("node"), _after("rest", F.char_length("label")).alias("left")))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once: ``word``, ``n``, ``other`` and ``other_n``."""
    steps = stored(word_steps(words), "word_steps")
    edges = stored(trie_edges(steps), "trie")
    states = _first_states(steps, edges)
    found = []
    while True:
        spelled = states.withColumns({"letter": _letter("left"), "second": _letter("left", 2)})
        # after a label of several letters, the second letter is part of it
        moved = spelled.join(edges, ["node", "letter", "second"])
        ended = F.col("other").isNotNull() & (F.col("left") == "")
        moved = moved.where(ended | (F.col("other").isNull() & F.startswith("left", F.col("label"))))
        left = _after("left", F.char_length("label")).alias("left")
        moved = stored(moved.select("word", "n", "other", "other_n", F.col("child").alias("node"), left), "near_words")
        found.append(moved.where("other IS NOT NULL").select("word", "n", "other", "other_n"))
        states = moved.where("other IS NULL").select("word", "n", "node", "left")
        if states.isEmpty():
            return reduce(DataFrame.union, found)


# --- forms -------------------------------------------------------------------------


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last.  Each round doubles the steps taken."""
    ends = stored(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ends.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "roots")
        ends = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms.join(ends, "word")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The form and root of each row of ``words(word, n)``, which holds every word once.

    ``form`` is the near word with the greatest ``n``, the first in code-point order among
    equals, if it has at least ``times`` (2 or more) the word's own; else null.  ``root`` is
    where forms lead, or the word itself.  ``n_near`` counts near words.
    """
    words = stored(words.select("word", "n").where("word IS NOT NULL"), "words")
    pairs = near_words(words)
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    nothing = words.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    most = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("less"), "other")))
    best = both.union(nothing).groupBy("word", "n").agg(F.count("other").alias("n_near"), most.alias("best"))
    taken = -F.col("best.less") >= times * F.col("n")
    forms = best.select(
        "word", "n", "n_near", F.when(taken, F.col("best.other")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n")
    )
    return _with_roots(stored(forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")
