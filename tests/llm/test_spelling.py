import random
import re
from collections import Counter

from shopsight.llm import spelling


def is_near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def by_hand(counts, ratio):
    forms, near = {}, {w: [v for v in counts if is_near(w, v)] for w in counts}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, n, len(near[word]), forms[word], counts.get(forms[word]), root))
    return sorted(rows)


def test_forms_equal_all_pairs(spark):
    rng = random.Random(2)
    # few letters, so that bigrams repeat within words and many words are near
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(6, 8))) for _ in range(500)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaab", "ababab", "bababa", "ababa" * 300, "ababa" * 300 + "b"}
    counts = {w: rng.choice([5, 5, 24, 25, 125, 700, 5000]) for w in words}
    found = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == by_hand(counts, 5)


def test_words_are_counted_over_whole_texts(spark, texts_of):
    texts = [None, "", "Straße STRASSE ÉCLAIR éclair x1y", "letter " * 3000]
    texts += ["Window letters garden-path café12au Öffnung"] * 7
    want = Counter("".join(c.lower() if c.isascii() else c for c in run)
                   for text in texts for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""))
    got = spelling.count_words(spelling.word_rows(texts_of(spark, texts)))
    assert dict(map(tuple, got.collect())) == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}


def test_empty_table_has_no_words(spark, texts_of):
    docs = texts_of(spark, ["a"]).where("doc_id < 0")
    assert spelling.spelling_forms(spelling.count_words(spelling.word_rows(docs))).collect() == []


def test_pivots_are_the_lightest_that_do_not_overlap():
    import numpy as np
    assert spelling.pivots(np.array([2, 3, 4]), np.array([5, 1, 2])) == [0, 2]
    assert spelling.pivots(np.array([0, 1, 7]), np.array([5, 1, 2])) == [1, 2]
