"""Cached piecewise encoding against encoding whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from credspark.llm.tokens import CachedTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts: marks after letters, digits and other signs, accents, contractions, odd spaces.
TEXTS = ["One two, one TWO. one!! two*** x&&& 3. 3,5 %% a.b.c. it's it's. it'S! don't;",
         "é. É, é. é! ß?  a b. \U0001f600. \U0001f600!! a\U0001f600!",
         "\x00 a\x00. \x1c b\x1f. <|endoftext|> a<|endoftext|>. x_. _, 'll. l' '", "",
         "word " * 3000 + "." * 500, "abcdefgh" * 400 + "!?", "\n\t\r\x0b\x0c ", "ÀÉß Straße, ŒUVRE œuvre İstanbul. naïve# (déjà) où$$ À! e\u0301t\u0301e.", "中文。 中文, пример. a中."]


# The second tokenizer keeps white space, so its texts cannot be encoded piece by piece.
@pytest.mark.parametrize("path", [PATH, PATH.replace("word_bpe_49k", "byte_bpe_50k")])
@pytest.mark.parametrize("limit", [0, 1000])
def test_cached_ids_equal_those_of_whole_texts(path, limit):
    whole = Tokenizer.from_file(path)
    cached = CachedTokenizer(path, limit)
    for _ in range(2):
        for text, ids in zip([*TEXTS, None], cached.ids([*(t.encode() for t in TEXTS), None], 7)):
            assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids + [7]
