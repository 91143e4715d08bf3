import itertools
import random

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from shopsight.llm import packing, token_counts


def test_best_fill_equals_exhaustive_search():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.randint(4, 40)
        lengths = sorted({rng.randint(1, capacity) for _ in range(rng.randint(1, 5))})
        counts = np.zeros(capacity + 1, np.int64)
        counts[lengths] = [rng.randint(1, 3) for _ in lengths]
        options = itertools.product(*(range(counts[k] + 1) for k in lengths))
        sums = [sum(n * k for n, k in zip(o, lengths, strict=True)) for o in options if o[-1]]  # with the longest
        fill = packing.best_fill(counts, capacity)
        assert all(0 < n <= counts[k] for k, n in fill.items())
        assert sum(k * n for k, n in fill.items()) == max(s for s in sums if s <= capacity)


@pytest.mark.parametrize("lengths", [[600] * 1000, [1023] * 7, [1] * 5000, [513, 512, 511] * 333, [37], []])
def test_windows_are_full_whatever_the_lengths(lengths):
    counts = np.bincount(lengths, minlength=1024) if lengths else np.zeros(1024, np.int64)
    plan = packing.Plan(counts, 1024)
    lengths = np.array(lengths, np.int64)
    numbers = pd.Series(lengths).groupby(lengths).cumcount().to_numpy(np.int64)
    pieces = [np.stack(p).T for p in plan.pieces(lengths, numbers)]
    row, start, size, sequence, offset = np.concatenate([np.empty((0, 5), np.int64), *pieces]).T
    assert np.array_equal(np.bincount(row, size, len(lengths)), lengths)
    total = int(lengths.sum())
    used = np.bincount(sequence, size) if total else np.empty(0)
    assert sorted(used, reverse=True) == [1024] * (total // 1024) + [1 << k for k in range(9, -1, -1) if total >> k & 1]
    assert len(plan.rules) < 5000


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark, texts_of, tokenizer_dir):
    rng = random.Random(5)
    texts = [None, "", "Is it?", "Is it?", "x<|endoftext|> y", " " * 5000, "\x00 日本語" * 900]
    texts += [" ".join(rng.choice(["a", "tree", "Über", "1999", "\n"]) for _ in range(rng.randint(1, 700))) for _ in range(150)]
    definition = token_counts.tokenizer_json(tokenizer_dir)
    library = Tokenizer.from_str(definition)
    docs = texts_of(spark, texts).repartition(3)
    pieces = packing.pack(docs.unionByName(docs.where("doc_id = 9")), definition, capacity=256).toPandas()
    for doc, own in pieces.groupby("doc_id"):
        want = np.array([*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        rows = 2 if doc == 9 else 1  # the repeated row is packed once more
        own = own.sort_values("start", kind="stable")
        assert own["length"].sum() == rows * len(want) and (own["doc_tokens"] == len(want)).all()
        assert all(p.ids == want[p.start:p.start + p.length].tobytes() for p in own.itertuples())
        covered = np.zeros(len(want), int)
        for p in own.itertuples():
            covered[p.start:p.start + p.length] += 1
        assert (covered == rows).all()
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() in [1 << k for k in range(9)]


def test_empty_table_gives_no_pieces(spark, texts_of, tokenizer_dir):
    assert packing.pack(texts_of(spark, ["a"]).where("doc_id < 0"), token_counts.tokenizer_json(tokenizer_dir)).collect() == []
