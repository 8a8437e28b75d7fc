"""Exact byte-pair encoding of whole texts in time linear in their length.

The encoder follows the merge order of the vocabulary without replaying merges.  At each place
of a word it takes the longest token that an Aho-Corasick automaton finds, keeps it if it may
stand beside the token before it, and otherwise tries shorter tokens, going back where none fits.
Two tokens may stand side by side if undoing their merges, the latest first, meets no pair that
the merge table would have joined across the seam.  Decoding gathers token texts by the offset
table of one Arrow string array.

It reads vocabularies of the ``tokenizers`` library that lower-case their text, drop white space
and mark word ends, and gives the ids that the library gives without added special tokens.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
import unicodedata
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

WORD_END = "</w>"
SHORT = 32  # letters of words that are remembered
STRING = re.compile(r"[^ \t\n\r\f\v]+")
END = "\n"  # stands for a word's end inside the encoder; no byte is written as a newline there


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one past 255."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Encoder and decoder of one vocabulary file.

    ``remembered`` bounds how many short words and pairs of tokens are kept for reuse, up to some 80 MB in all.
    """

    def __init__(self, path: str, remembered: int = 200_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in self.special.items()}}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.size = len(self.names)
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: list[tuple[int, int] | None] = [None] * self.size
        self.born = [-1] * self.size
        for rank, (left, right) in enumerate(merges):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.rank[pair], self.halves[whole], self.born[whole] = rank, pair, rank
        letters = {t.removesuffix(WORD_END) + END * t.endswith(WORD_END): i for t, i in vocabulary.items()}
        self.whole = {t: i for t, i in letters.items()
                      if self.halves[i] is None or self.may_touch(*self.halves[i], self.born[i])}
        self.length = [0] * self.size
        self.shorter: list[int | None] = [None] * self.size
        self.automaton = ahocorasick.Automaton()
        for text, i in self.whole.items():
            self.length[i] = len(text)
            self.shorter[i] = next((self.whole[text[:k]] for k in range(len(text) - 1, 0, -1)
                                    if text[:k] in self.whole), None)
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.byte_letter = dict(enumerate(byte_letters()))
        self.words = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.path = path
        # the tables of seams and words met before, least recently used ones dropped first
        self.may_touch = functools.lru_cache(remembered)(self.may_touch)
        self.known_word = functools.lru_cache(remembered)(self.new_word)
        self.known_size = functools.lru_cache(remembered)(lambda string: len(self.encode_string(string)) // 4)
        self.spelled = pa.array([f"{t} " for t in self.names], pa.large_string())
        self.decimal = pa.array([f"{i} " for i in range(self.size)], pa.large_string())

    def may_touch(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether merging keeps a seam between the two tokens, looking at merges ranked under ``before``."""
        while True:
            if self.rank.get((left, right), math.inf) < before:
                return False
            if self.born[left] < 0 and self.born[right] < 0:
                return True
            if self.born[left] > self.born[right]:
                before, left = self.born[left], self.halves[left][1]
            else:  # a merge of the same rank further left comes first
                before, right = self.born[right] + 1, self.halves[right][0]

    @functools.cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode_word(self, word: str) -> bytes:
        """Ids, as 32-bit integers, of one word given in byte letters."""
        return self.known_word(word) if len(word) <= SHORT else self.new_word(word)

    def new_word(self, word: str) -> bytes:
        text = word + END
        size, length, longest, may_touch = len(text), self.length, self.automaton.iter_long, self.may_touch
        tokens: list[int] = []
        at, dead = 0, set()
        found = longest(text)
        last, token = next(found, (-1, None))
        while at < size:
            while token is not None and (tokens and not may_touch(tokens[-1], token) or at + length[token] in dead):
                token = self.shorter[token]
            if token is None:  # nothing that starts here can follow: take the token before it back
                dead.add(at)
                token = tokens.pop()
                at -= length[token]
            else:
                tokens.append(token)
                at += length[token]
                if at != last + 1:  # a shorter token was taken: look on from its end
                    found = longest(text, at)
                last, token = next(found, (-1, None))
        return array("i", tokens).tobytes()

    def encode_string(self, string: str) -> bytes:
        """Ids, as 32-bit integers, of a string without ASCII white space."""
        if string.isascii():
            if string.isalpha():
                return self.encode_word(string.lower())
            if string[:-1].isalpha() and string[-1] in ".,;:!?":
                return self.encode_word(string[:-1].lower()) + self.encode_word(string[-1])
        return b"".join([array("i", [self.special[part]]).tobytes() if part in self.special else
                         b"".join(map(self.encode_word, self.split(part)))
                         for part in (self.marks.split(string) if "<|" in string else [string])])

    def split(self, string: str) -> list[str]:
        """Words in byte letters; past the Latin letters the library decides what a letter is."""
        if max(string, default="") < "\u0250":
            plain = unicodedata.normalize("NFC", string).lower()
            return [word.encode().decode("latin-1").translate(self.byte_letter) for word in self.words.findall(plain)]
        plain = self.library.normalizer.normalize_str(string)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids begin (and the last ones end)."""
        strings = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
        coded = strings.flatten().dictionary_encode()
        known = [self.encode_string(s) for s in coded.dictionary.to_numpy(zero_copy_only=False)]
        flat = np.frombuffer(b"".join(known), np.int32)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        first = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy(zero_copy_only=False)
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        # places of all ids in ``flat``, in 32 bits where they fit to save memory
        small = np.int32 if ends[-1] < 2**31 else np.int64
        places = np.repeat((first[codes] - ends[:-1]).astype(small), counts)
        places += np.arange(ends[-1], dtype=small)
        ids = flat[places]
        bounds = strings.offsets.to_numpy()
        return ids, ends[bounds - bounds[0]]

    def count(self, text: str) -> int:
        """Number of ids of one text; for short texts faster than encoding an array of them."""
        return sum(self.known_size(s) if len(s) <= SHORT else len(self.encode_string(s)) // 4 for s in STRING.findall(text))

    def decode(self, ids: np.ndarray) -> pa.Array:
        """Each id's token text and a blank; together they are the decoded text and a last blank."""
        return self.spelled.take(pa.array(ids))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a file, built once in each Python process."""
    return WordEncoder(path)


def spans_of(strings: pa.Array, starts: np.ndarray) -> list[memoryview]:
    """Bytes of consecutive runs of strings, each run without its last blank."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset:][starts]
    view = memoryview(data or b"")
    return [view[a:max(a, b - 1)] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
