"""The word encoder against the tokenizer on whole texts."""

import random

import numpy as np
from tokenizers import Tokenizer

from shiftlens.llm import language_profiles, order_minhash
from shiftlens.llm.queries import tokenizer_file
from shiftlens.llm.word_encoder import WordEncoder, encoder

# Marks that lower case, normalisation or the tokenizer's own rules treat specially.
MARKS = "abAsStTrRmdvelL'''’\"  \n\t\r_-!.,09½²ΣσςİıßéÉ̱́̇HhJ̌한漢하\x01\x00\x1c\x85\xa0​😀👍🏽Kſ"


def test_ids_are_those_of_the_whole_text():
    content = tokenizer_file("word_bpe_49k.json")
    plain, encode = Tokenizer.from_buffer(content), WordEncoder(content)
    plain.encode_special_tokens = True
    rng = random.Random(5)
    texts = ["", "<|endoftext|> it's THE End", "x" * 5000, "!" * 5000]
    texts += ["".join(rng.choice(MARKS) for _ in range(rng.randrange(30))) for _ in range(20_000)]
    for text in texts:
        wanted = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == wanted, repr(text)


def test_steps_that_do_not_encode_free_the_remembered_words():
    for step in (language_profiles._count, order_minhash._sketcher(0.8, 40, 5)):
        encoder(tokenizer_file("word_bpe_49k.json"))("some words")
        assert encoder.cache_info().currsize == 1
        assert list(step(iter([]))) == []
        assert encoder.cache_info().currsize == 0
