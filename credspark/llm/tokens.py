"""Token ids of whole texts inside Spark tasks."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A run of these marks after a letter always starts a token of its own, so a piece that ends in
#: one is put together from two known parts.
_MARKS = b".,!?;:*&%#$)"


class CachedTokenizer:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen.

    For tokenizers that drop white space and end every token at a change between letters and
    punctuation, encoding the pieces between ASCII white space and joining their ids gives
    exactly the ids of the whole text; natural text repeats its pieces, so most need no
    encoding. At most ``limit`` pieces are remembered, which bounds the memory. With a tokenizer
    that treats white space otherwise, texts are encoded whole.
    """

    def __init__(self, path: str, limit: int = 1_500_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        tokens = Tokenizer.from_file(path)
        self._encode = tokens.encode_batch_fast
        self._in_pieces = _ends_at_blanks(tokens)
        self._word = tokens.model.tokenize if _takes_words_whole(tokens) else None
        self._letters = _Letters(tokens)
        self._limit = limit
        self._forget()

    def _forget(self) -> None:
        # Known pieces as an Arrow array, with their ids end to end: a fraction of a dictionary's
        # memory. Blanks around a text give empty pieces, which have no ids.
        self._pieces = pa.array([""])
        self._flat = np.zeros(0, dtype="<u4")
        self._starts = np.zeros(2, dtype=np.int32)

    def ids(self, texts: Iterable[bytes | None], end_id: int) -> Iterator[np.ndarray]:
        """The ids of each UTF-8 text (null: none) followed by ``end_id``, as unsigned 32-bit."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            group.append(text or b"")
            size += len(group[-1])
            if size > 6_000_000:
                yield from self._join(group, end_id)
                group, size = [], 0
        if group:
            yield from self._join(group, end_id)

    def _join(self, group: list[bytes], end_id: int) -> Iterator[np.ndarray]:
        if not self._in_pieces:
            whole = self._encode([text.decode("utf-8", "replace") for text in group],
                                 add_special_tokens=False)
            yield from (np.array([*text.ids, end_id], dtype="<u4") for text in whole)
            return
        if len(self._pieces) > self._limit:
            self._forget()
        split = pc.ascii_split_whitespace(pa.array(group, pa.binary()).view(pa.string()))
        pieces = split.flatten()
        found = pc.index_in(pieces, value_set=self._pieces)
        if found.null_count:
            lacking = pieces.filter(found.is_null())
            first = len(self._pieces)
            self._add(lacking.unique())
            rest = pc.index_in(lacking, value_set=self._pieces[first:])
            found = pc.replace_with_mask(found, found.is_null(),
                                         pc.add(rest, pa.scalar(first, pa.int32())))
        at = found.to_numpy()
        lengths = (self._starts[1:] - self._starts[:-1])[at]
        ends = np.cumsum(lengths)
        place = np.repeat((self._starts[at] - ends + lengths).astype(np.int32), lengths)
        place += np.arange(len(place), dtype=np.int32)
        ids = self._flat[place]
        stops = np.concatenate([[0], ends])[split.offsets.to_numpy()[1:]]
        ids = np.insert(ids, stops, end_id)
        stops = stops + np.arange(1, len(stops) + 1)
        for start, stop in zip([0, *stops], stops):
            yield ids[start:stop]

    def _add(self, pieces: pa.Array) -> None:
        """Look up new pieces and put them behind the known ones."""
        new = pieces.view(pa.binary()).to_pylist()
        known = self._learn(set(new))
        ids = [known[piece] for piece in new]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._flat = np.concatenate([self._flat, np.frombuffer(b"".join(ids), dtype="<u4")])
        self._starts = np.concatenate(
            [self._starts, (self._starts[-1] + np.cumsum(lengths)).astype(np.int32)])

    def _look_up(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of those pieces that are known already."""
        found = pc.index_in(pa.array(pieces, pa.binary()).view(pa.string()),
                            value_set=self._pieces).to_pylist()
        return {piece: self._flat[self._starts[at]:self._starts[at + 1]].tobytes()
                for piece, at in zip(pieces, found) if at is not None}

    def _learn(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The ids of new pieces, and of the parts that they were put together from."""
        marked = {}
        for piece in pieces:
            head = piece.rstrip(_MARKS)
            if len(head) < len(piece) and _is_word(head.decode("utf-8", "replace")[-1:]):
                marked[piece] = head, piece[len(head):]
        known = self._look_up(list(set().union(*marked.values())))
        new = pieces.difference(marked).union(*marked.values()).difference(known)
        todo = []
        for piece in new:
            text = piece.decode("utf-8", "replace")
            if self._word and _is_word(text):
                parts = self._word(text.translate(self._letters))
                known[piece] = array("I", [part.id for part in parts]).tobytes()
            else:
                todo.append((piece, text))
        for at in range(0, len(todo), 20_000):
            part = todo[at:at + 20_000]
            encoded = self._encode([text for _, text in part], add_special_tokens=False)
            for (piece, _), enc in zip(part, encoded):
                known[piece] = array("I", enc.ids).tobytes()
        for piece, (head, marks) in marked.items():
            known[piece] = known[head] + known[marks]
        return known


def _is_word(text: str) -> bool:
    """Whether a text is made of letters of Latin-1 alone."""
    return text.isalpha() and max(text) < "\u0100"


class _Letters(dict):
    """What a tokenizer's steps before its model make of each letter, by code point."""

    def __init__(self, tokens) -> None:
        super().__init__()
        self._tokens = tokens

    def __missing__(self, code: int) -> str:
        letter = self._tokens.normalizer.normalize_str(chr(code))
        parts = self._tokens.pre_tokenizer.pre_tokenize_str(letter)
        self[code] = "".join(part for part, _ in parts)
        return self[code]


def _ends_at_blanks(tokens) -> bool:
    """Whether a text's ids are those of its pieces between white space."""
    text = "  One two,\n\nthree's 40% \t(d\u00e9j\u00e0 vu) \u2014 x\r\n "
    whole = tokens.encode(text, add_special_tokens=False).ids
    return whole == [i for piece in text.split()
                     for i in tokens.encode(piece, add_special_tokens=False).ids]


def _takes_words_whole(tokens) -> bool:
    """Whether a word reaches the tokenizer's model whole, letter by letter, so that the model can
    be asked directly, without the much slower steps before it."""
    if tokens.normalizer is None or tokens.pre_tokenizer is None or any(
            added.content.isalpha() for added in tokens.get_added_tokens_decoder().values()):
        return False
    word = ascii_letters + "".join(c for c in map(chr, range(0x80, 0x100)) if c.isalpha())
    parts = tokens.pre_tokenizer.pre_tokenize_str(tokens.normalizer.normalize_str(word))
    return [part for part, _ in parts] == [word.translate(_Letters(tokens))]


@lru_cache(maxsize=1)
def tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for each Python worker, kept between its tasks."""
    return CachedTokenizer(path)
