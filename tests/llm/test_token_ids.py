import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopsight.llm import token_counts, token_ids

rng = random.Random(9)
ALPHABET = ["a", "tree", "Über", "7", "日本", "'s", "!", ".", " ", " ", " ", "  ", "\n", "\t", "　", "\xa0", "\x1c", "▁", "\x00", "é"]
TEXTS = ["", " ", "  ", " a", "a ", "<|endoftext|>", "a <|endoftext|> b", " " * 250_001 + "a", "x" * 60_000 + " b"]
TEXTS += ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 30))) for _ in range(5000)]


@pytest.mark.parametrize("special", [True, False])
def test_byte_level_ids_equal_library(tokenizer_dir, special):
    definition = token_counts.tokenizer_json(tokenizer_dir)
    library, own = Tokenizer.from_str(definition), token_ids.ByteLevelIds(definition, special)
    library.encode_special_tokens = not special
    for text, ids in zip(TEXTS, own.encode(TEXTS), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert b"".join(own.tokens[k] for k in ids) == text.encode()


def test_piece_ids_equal_library(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), token_ids.PieceIds(model)
    assert own.apart
    for texts in (TEXTS[:2000], TEXTS[1000:]):
        assert [ids.tolist() for ids in own.encode(texts)] == library.encode(texts)
