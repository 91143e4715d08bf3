import random
import time

import tiktoken
from tokenizers import Tokenizer

from shopsight.llm import byte_pairs, token_counts

rng = random.Random(6)
TEXTS = [None, "", " ", "Is it?  \n\n\n yes's", "a" * 3000, "abab" * 400, "日本語" * 90, "x<|endoftext|> y", "\x00\x07", "Is it?"]
TEXTS += ["".join(rng.choice("etaoin shrü1.'\n") for _ in range(rng.randint(1, 300))) for _ in range(150)]


def test_byte_pairs_equal_library_and_round_trip(spark, texts_of, tokenizer_dir):
    ranks = byte_pairs.ranks_file(tokenizer_dir)
    pairs = byte_pairs.BytePairs(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=pairs.tokens, special_tokens={})
    coded = texts_of(spark, TEXTS).select("doc_id", byte_pairs.encoder(spark, ranks)("text").alias("e"))
    rows = coded.select("doc_id", "e.*", byte_pairs.decoder(spark, ranks)("e.ids").alias("again")).collect()
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == bytes(row["again"]) == text.encode()


def test_very_long_runs_take_seconds(tokenizer_dir):
    pairs = byte_pairs.BytePairs(byte_pairs.ranks_file(tokenizer_dir))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=pairs.tokens, special_tokens={})
    for letters in ("abcdefghinorst", "a", "é日ab"):
        run = "".join(rng.choices(letters, k=5000))
        assert pairs.encode([run])[0].tolist() == library.encode_ordinary(run)
    run = "".join(rng.choices("etaoinshrdlu", k=1_000_000))
    start = time.process_time()
    ids = pairs.encode([run])[0].tolist()
    assert time.process_time() - start < 30 and pairs.decode(ids) == run.encode()


def test_token_counts_equal_library(spark, texts_of, tokenizer_dir):
    definition = token_counts.tokenizer_json(tokenizer_dir)
    docs = texts_of(spark, TEXTS)
    docs = docs.unionByName(docs.where("doc_id < 5"))  # repeated rows stay rows
    got = sorted(tuple(r) for r in token_counts.count_tokens(docs, definition, most_common=20).collect())
    assert got == sorted(tuple(r) for r in token_counts.count_tokens(docs, definition, most_common=0).collect())
    library = Tokenizer.from_str(definition)
    want = [(k, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(TEXTS)]
    assert got == sorted(want + want[:5])
    assert token_counts.count_tokens(docs.where("doc_id < 0"), definition).collect() == []


def test_common_pieces_are_the_most_frequent(spark, texts_of):
    docs = texts_of(spark, ["a b c", "a b", "a", "", "x" * 100, "x" * 100] * 20)
    assert set(token_counts.common_pieces(docs, [], 1)) == {"a"}
    assert set(token_counts.common_pieces(docs, [], 10)) == {"a", " b", " c"}
