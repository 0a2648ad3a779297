import random

import pytest

from ridepulse.llm.spelling import frequent_words, spelling_variants


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :])


def expected(counts, times=2):
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if one_edit_apart(word, w)]
        near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    rows = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, n, near[word], counts.get(forms[word]))
    return rows


def check(spark, counts):
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    found = spelling_variants(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len(counts)
    assert {r.word: tuple(r)[1:] for r in rows} == expected(counts)


@pytest.mark.parametrize("letters,longest", [("ab", 7), ("abcé", 5), ("aß中🙂", 6)])
def test_random_words_match_brute_force(spark, letters, longest):
    rng = random.Random(longest)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, longest))) for _ in range(150)}
    check(spark, {w: rng.choice([1, 2, 3, 4, 8, 9, 20, 100]) for w in sorted(words)})


def test_long_words_and_runs_of_one_letter(spark):
    long = "abcdefghij" * 300
    words = [long, long[:1500] + long[1501:], long[:-1], "x" + long[1:], "aaaaa", "a\0aaa", "aaaaaa", "aaaaaaa", "baaaaa", "aaaab"]
    check(spark, {w: 3 ** (k % 5) for k, w in enumerate(words)})


def test_one_word_alone_and_no_words(spark):
    check(spark, {"alone": 4})
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_parts_of_counts_are_added(spark):
    rows = [("grüße", 2), ("grüße", 1), ("kurz", 5), ("selten", 2), (None, 4)]
    found = frequent_words(spark.createDataFrame(rows, "word string, n long"))
    assert [tuple(r) for r in found.collect()] == [("grüße", 3)]
