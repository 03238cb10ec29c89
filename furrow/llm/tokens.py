"""Token ids of whole texts inside Python tasks."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer

#: Before a space that a word follows, every supported pre-tokenizer ends a token.
_CUT = re.compile(r"(?= \S)")
#: A space that no word follows.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Marks a piece that no space stands before.
_START = "\0"
#: Latin and Cyrillic letters. None combines with the next one or changes by what stands around it.
_LETTERS = [letter for letter in map(chr, [*range(0x300), *range(0x400, 0x530)]) if letter.isalpha()]
#: What may stand between words without a space. An apostrophe may belong to the letters after it.
_MARKS = re.compile(r"[!-&(-/:-@\[-`{-~]*\n?")

_encoders: dict[str, WordEncoder] = {}


class WordEncoder(dict[str, bytes]):
    """Encodes texts word by word and remembers the ids of the words it has met.

    A natural text repeats its words, so most of them cost one dictionary look-up. The ids equal
    those of `Tokenizer.encode(text, add_special_tokens=False)` for tokenizers that split a text
    before each space followed by a word, as byte-level and word-end BPE do.

    A new word of letters goes straight to the tokenizer's model, in the form the tokenizer would
    give it; normalizing and splitting it would take most of the time.
    """

    def __init__(self, definition: str, most_words: int = 500_000) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.added = list(self.tokenizer.get_added_tokens_decoder().values())
        self.special = [token.content for token in self.added]
        self.most_words = most_words
        self.letters, self.space = self._forms()
        self.runs = re.compile(f"([{''.join(map(chr, self.letters))}]+)") if self.letters else None
        self.marks: dict[str, bytes | None] = {}
        # A word comes in several pieces: with and without a comma, with small and capital letters.
        self.form_ids = lru_cache(100_000)(self._form_ids)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        for at, text in enumerate(texts):
            if at % 500 == 0 and len(self) > self.most_words:
                # Common words are met early, so the older half is the one worth keeping.
                kept = dict(islice(self.items(), self.most_words // 2))
                self.clear()
                self.update(kept)
                self.marks.clear()
            yield b"".join(map(self.__getitem__, self._pieces(text)))

    def __missing__(self, piece: str) -> bytes:
        ids = self._spelt(piece) if self.runs else None
        if ids is None:
            ids = self._whole(piece[1:] if piece[:1] == _START else f" {piece}")
        self[piece] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        """The words of a text, without the space before them."""
        if _START in text or any(special in text for special in self.special):
            return [_START + text]
        if _LOOSE_SPACE.search(text):
            return [piece[1:] if piece[:1] == " " else _START + piece for piece in _CUT.split(text)]
        pieces = text.split(" ")
        pieces[0] = _START + pieces[0]
        return pieces

    def _whole(self, text: str) -> bytes:
        # Without offsets the tokenizer is faster.
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _spelt(self, piece: str) -> bytes | None:
        """The ids of words of letters with marks between or after them; None for other pieces."""
        before, *runs = self.runs.split(piece)
        if before or not runs:
            return None
        ids, space = b"", self.space
        for word, mark in zip(runs[::2], runs[1::2]):
            if mark not in self.marks:
                self.marks[mark] = self._whole(mark) if _MARKS.fullmatch(mark) and self._cuts(mark) else None
            end = self.marks[mark]
            if end is None:
                return None
            ids += self.form_ids(space + word.translate(self.letters)) + end
            space = ""
        return ids

    def _form_ids(self, form: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(form)]).tobytes()

    def _split(self, text: str) -> list[str]:
        """What the model gets to see of a text."""
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _forms(self) -> tuple[dict[int, str], str]:
        """What the model gets to see of each letter, and of the space before a word.

        There are no letters if the tokenizer splits words of letters or changes them otherwise than letter by letter.
        """
        if self.tokenizer.pre_tokenizer is None or any(token.normalized for token in self.added):
            return {}, ""
        space = self._split(" a")[0][:-1]
        seen = {ord(letter): self._split(f" a{letter}") for letter in _LETTERS}
        letters = {letter: parts[0][len(space) + 1 :] for letter, parts in seen.items() if len(parts) == 1}
        word = "".join(map(chr, letters))
        word += word[::-1]
        return (letters, space) if self._split(f" {word}") == [space + word.translate(letters)] else ({}, "")

    def _cuts(self, mark: str) -> bool:
        """Whether the tokenizer ends a token before and after a mark between letters."""
        return not mark or self._split(f" a{mark}b") == [f"{self.space}a", *self._split(mark), "b"]


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition; tasks that follow find its words known."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]
