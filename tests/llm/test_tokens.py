"""Ids put together from pieces equal those of whole texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.tokens import PieceEncoder, default_tokenizer, tokenizer_text

PARTS = ["word", "Don't", "it's", "é", "é", "½", "42", "3.14", "_", "|", "<|endoftext|>", "a<|endoftext|>b", ".", ",", "$$$", "'", "'s", "\"",
         "<", "̸", "́", "\n", "\n\n", "\r\n", "\t", " ", "  ", " ", " ", "漢字", "\0", "-", "(x)", "###"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    encoder = PieceEncoder(tokenizer_text(default_tokenizer(name)))

    @settings(max_examples=1500, deadline=None)
    @given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
    def check(text):
        ids, sizes = encoder.encode([text, None, text])
        whole = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == whole * 2 and sizes.tolist() == [len(whole), 0, len(whole)]

    check()


def test_a_full_memory_of_words_keeps_the_frequent_ones():
    # Made-up words; most are new, so that the encoder has to forget some of them.
    texts = [f"the word{i}, and w{i % 7} of the {'x' * (i % 40)}{i}" for i in range(400)]
    encoder = PieceEncoder(tokenizer_text(default_tokenizer("word_bpe_49k.json")), most_pieces=50)
    for at in range(0, 400, 10):
        ids, sizes = encoder.encode(texts[at:at + 10])
        whole = [encoder._tokenizer.encode(t, add_special_tokens=False).ids for t in texts[at:at + 10]]
        assert ids.tolist() == sum(whole, []) and sizes.tolist() == list(map(len, whole))
        assert len(encoder._pieces._codes) < 120
    assert "the" in encoder._pieces._codes
