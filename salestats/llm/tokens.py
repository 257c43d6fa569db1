"""Token ids of whole texts with a byte-level BPE vocabulary file.

The vocabulary's split pattern never joins characters across a single space or
line break between words, so each word can be encoded alone, together with the
one space or break before it.  All words of a batch are looked up at once by
their hashes; only words not seen before go to the tokenizer.  Texts with other
white space are encoded whole.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from salestats.llm.words import located_words, mixed, separator_table

#: Places for remembered words; a new word replaces what its place held.
WORD_PLACES = 1 << 21
#: Remembered ids beyond which a worker starts afresh.
REMEMBERED_IDS = 10_000_000
#: Text that is encoded at once.
BATCH_BYTES = 2 << 20
VOCABULARY = "byte_bpe_50k.json"

_BREAKS = separator_table(b"\n", fold_case=False)
#: White space that the fast path leaves to the tokenizer: other characters than
#: space and line break, and runs of more than one.
_RARE_SPACES = [bytes([b]) for b in b"\t\v\f\r\x1c\x1d\x1e\x1f"] + [
    c.encode() for c in "\x85\xa0\u1680\u205f\u3000"] + [b"  ", b"\n\n", b" \n", b"\n "]
_PUNCTUATION_BLOCK = "\u2000".encode()[:2]
_WIDE_SPACES = re.compile("[\u2000-\u200a\u2028\u2029\u202f]")


def _has_rare_spaces(text: bytes) -> bool:
    return (text[0] in b" \n" or text[-1] in b" \n" or any(s in text for s in _RARE_SPACES)
            or _PUNCTUATION_BLOCK in text and bool(_WIDE_SPACES.search(text.decode())))


def default_vocabulary() -> str:
    """Path of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _byte_alphabet() -> dict[int, str]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable characters stand for themselves, the others for 256 onwards.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class Encoder:
    """Encodes texts and remembers the ids of words, by word hash and what stands before the word."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = _byte_alphabet()
        self.marks = {mark: self._whole(mark) for mark in ".,"}
        self.line_break = self._whole("\n")
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(WORD_PLACES, np.uint64)
        self.first, self.size = np.zeros(WORD_PLACES, np.int64), np.zeros(WORD_PLACES, np.int32)
        self.ids = np.empty(0, np.uint32)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, word: str, before: int) -> list[int]:
        """Ids of a word after nothing (0), a space (32) or a line break (10)."""
        start = self.line_break if before == 10 else []
        letters, mark = (word[:-1], word[-1]) if word[-1] in self.marks else (word, "")
        if letters.isalpha():  # letters are one piece for the model, a closing mark another
            piece = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.alphabet)
            found = self.tokenizer.model.tokenize(self.alphabet[32] + piece if before == 32 else piece)
            return [*start, *(t.id for t in found), *self.marks.get(mark, ())]
        return start + self._whole(" " + word if before == 32 else word)

    def _learn(self, words: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Add the words' ids to the remembered ones; where each word's begin, and how many they are."""
        new = [self._word(*w) for w in words]
        size = np.array([len(x) for x in new], np.int32)
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.array([i for x in new for i in x], np.uint32)])
        return first, size

    def _encode_plain(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        (hashes, bounds), (data, starts, ends) = located_words(texts, _BREAKS)
        before = np.frombuffer(data, np.uint8)[starts - 1]
        before[bounds[:-1]] = 0
        keys = mixed(hashes + before)
        place = (keys & np.uint64(WORD_PLACES - 1)).astype(np.int64)
        first, size = self.first[place], self.size[place]
        missing = np.flatnonzero((self.keys[place] != keys) | (size == 0))
        if len(missing):
            _, index, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            new_first, new_size = self._learn(
                [(data[starts[i]:ends[i]].decode(), int(before[i])) for i in missing[index]])
            at = place[missing[index]]
            at, chosen = np.unique(at, return_index=True)  # one word for each place
            self.keys[at], self.first[at], self.size[at] = keys[missing[index]][chosen], new_first[chosen], new_size[chosen]
            first[missing], size[missing] = new_first[inverse], new_size[inverse]
        done = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self.ids[np.repeat(first - done[:-1], size) + np.arange(done[-1])]
        return [ids[a:b] for a, b in zip(done[bounds[:-1]], done[bounds[1:]])]

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Ids (unsigned 32-bit) of each whole UTF-8 text; none for a null text."""
        out: list = [np.empty(0, np.uint32)] * len(texts)
        plain, size = [], 0
        for i, text in enumerate(texts):
            if text and (_has_rare_spaces(text) or any(s in text for s in self.special)):
                out[i] = np.array(self._whole(text.decode()), np.uint32)
            elif text:
                plain.append(i)
                size += len(text)
            if plain and (size >= BATCH_BYTES or i == len(texts) - 1):
                for k, ids in zip(plain, self._encode_plain([texts[k] for k in plain])):
                    out[k] = ids
                plain, size = [], 0
        return out


_encoders: dict[str, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """This process's encoder for a vocabulary file."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = Encoder(vocabulary)
    return _encoders[vocabulary]
