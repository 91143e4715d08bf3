import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopsight.llm import alignment, token_counts, token_ids

rng = random.Random(8)
TEXTS = [None, "", " ", "a", "Is it?  \n\n yes", "Is it?", "x<|endoftext|> y", "one▁two", "<0x0A>", "日本語é\x00", "q" * 3000]
TEXTS += [" ".join(rng.choice(["tree", "trees", "Über", "1999", "\n", "unlikely"]) for _ in range(rng.randint(1, 60)))
          for _ in range(60)]


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def by_hand(texts, definition, model):
    """The same numbers from plain loops over bytes."""
    left, right = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    left.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        if not text or "▁" in text:  # that sign reads back as a space
            rows.append(([], [], []))
            continue
        a = left.encode(" " + text, add_special_tokens=False)
        own_a = [(k, len(left.id_to_token(k))) for k in a.ids]  # a letter per byte
        own_b = [(k, 1 if right.is_byte(k) else len(right.id_to_piece(k).replace("▁", " ").encode())) for k in right.encode(text)]
        at_byte = [[(n, k) for n, (k, size) in enumerate(own) for _ in range(size)] for own in (own_a, own_b)]
        links = [(a[1], b[1]) for (a, b), _ in itertools.groupby(zip(*at_byte, strict=True))]
        counts.update(links)
        ends = [set(itertools.accumulate(size for _, size in own)) for own in (own_a, own_b)]
        groups, i, j, seen = [], 0, 0, [0, 0]
        for end in sorted(ends[0] & ends[1]):
            group = ([], [])
            while seen[0] < end:
                group[0].append(own_a[i][0])
                seen[0] += own_a[i][1]
                i += 1
            while seen[1] < end:
                group[1].append(own_b[j][0])
                seen[1] += own_b[j][1]
                j += 1
            groups.append("|".join(",".join(map(str, side)) for side in group))
        rows.append(((own_a, own_b), links, groups))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(*(map(len, tokens) if tokens else (0, 0)), len(groups), len(links), sum(counts[k] == most[k[1]] for k in links),
             sum(counts[k] for k in links), ";".join(groups)) for tokens, links, groups in rows]


def test_alignment_equals_plain_loops(spark, texts_of, tokenizer_dir, model):
    definition = token_counts.tokenizer_json(tokenizer_dir)
    docs = texts_of(spark, TEXTS + TEXTS[5:6]).repartition(7)
    want = [(k, *row) for k, row in enumerate(by_hand(TEXTS + TEXTS[5:6], definition, model))]
    assert sorted(map(tuple, alignment.align(docs, definition, model).collect())) == want
    assert sorted(map(tuple, alignment.align(docs, definition, model, most_pairs=0).collect())) == want
    assert alignment.align(docs.where("doc_id < 0"), definition, model).collect() == []


def test_vectors_meet_over_several_rounds(spark, texts_of, tokenizer_dir, model):
    definition = token_counts.tokenizer_json(tokenizer_dir)
    coded = alignment.encoded(texts_of(spark, TEXTS), definition, model, "doc_id", "text")
    tokens = token_ids.ByteLevelIds(definition).tokens, token_ids.PieceIds(model).tokens
    sizes = spark.sparkContext.broadcast(tuple(np.fromiter(map(len, t), np.int64) for t in tokens))
    one, many = (sorted(map(tuple, alignment.pair_totals(coded.repartition(n), sizes).collect()))
                 for n in (1, 2 * alignment.BRANCH + 1))
    assert one == many and one


def test_perfect_hash_is_minimal_and_verifies_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 47, 50_000, np.uint64))
    assert sorted(alignment.PairHash(keys).index(keys)) == list(range(len(keys)))
    table = alignment.PairTable(keys[::2], np.arange(1, len(keys[::2]) + 1))
    assert (table.get(keys[::2]) == np.arange(1, len(keys[::2]) + 1)).all()
    assert not table.get(keys[1::2]).any()
    assert not alignment.PairTable(keys[:0], np.empty(0, np.int64)).get(keys).any()
