"""Encoders for three kinds of public vocabulary files, with bounded memory for texts of any length.

Long texts are cut where no token can span the cut. The ids are those that the
vocabulary's own library gives for the whole text.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from gleaner.llm.bpe import PATTERN
from gleaner.llm.common import text_bytes

KNOWN_WORDS = 300_000  # encoded words that a worker remembers
LASTING_WORDS = 100_000  # of them, those met first, mostly the frequent ones, stay when the others are dropped
PART = 1 << 20  # characters of a text that are encoded at a time

_cut = re.compile("[^\\s\u2581](?= [^\\s\u2581])").search


def parts(text: str, size: int = PART) -> Iterator[str]:
    """A text in parts of about ``size`` characters; each but the first begins with a single space before a word."""
    start = 0
    while len(text) - start > size and (found := _cut(text, start + size)):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


class WordEncoder:
    """BPE on lower-cased words with a mark at the end of each word (a ``tokenizers`` file).

    Merges run in ``tiktoken``, with a NUL byte as the mark. Words with characters
    outside the common scripts, whose normal form might differ, go to ``tokenizers``.
    ``encode_all`` finds the ids of each different word of many texts once.
    """

    _END = "</w>"
    _plain = re.compile("[\x01-\x1b\x20-\u012f\u0131-\u024f\u0400-\u045f\u2010-\u2027\u2030-\u205e\u4e00-\u9fa5]*").fullmatch

    # the split whose pieces ``spelled_out`` finds from kinds of characters: letters, digits, others
    _split = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    _kinds = (r"\p{L}", r"\p{N}")

    def __init__(self, path: str):
        self.known: dict[str, bytes] = {}
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            parsed = json.load(file)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        split = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        self.by_kind = split == self._split
        self.kinds = np.zeros(1 << 16, np.int8)
        plain = "".join(c for c in map(chr, range(0xD800)) if self._plain(c))
        for kind, pattern in enumerate(self._kinds, 1):
            self.kinds[[ord(c) for c in regex.findall(pattern, plain)]] = kind
        self.marks = [t["content"] for t in parsed["added_tokens"]]
        # the printable stand-ins of the bytes that have no character of their own
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}

        def spelled(token: str) -> bytes:
            plain = token.removesuffix(self._END)
            return bytes(letters[c] for c in plain) + b"\x00" * (plain != token)

        # single bytes, then bytes that end a word, then the merges in their order
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 0]): 256 + b for b in range(256)}
        for pair in merges:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            ranks.setdefault(spelled(left + right), len(ranks))
        self.bpe = tiktoken.Encoding("words", pat_str="[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ids = np.zeros(len(ranks), "<i4")
        self.last = np.zeros(len(ranks), bool)
        for token, number in vocabulary.items():
            rank = ranks.get(spelled(token))
            if rank is not None:
                self.ids[rank], self.last[rank] = number, token.endswith(self._END)

    def split(self, text: str) -> list[str]:
        """The words of a text in lower case. One for the library comes as it is, with a NUL before it."""
        if self._plain(text) and not any(m in text for m in self.marks):
            return text.lower().split()
        return [w.lower() if self._plain(w) and not any(m in w for m in self.marks) else "\x00" + w
                for w in text.replace("\n", " ").split(" ") if w]

    def pieces(self, word: str) -> list[str]:
        return [word[:-1], word[-1]] if word[:-1].isalpha() and not word[-1].isspace() else self.words(word)

    def learn(self, words: list[str]) -> None:
        """Finds the ids of new words."""
        odd = [w for w in words if w[0] == "\x00"]
        for w in odd:
            self.known[w] = np.array(self.library.encode(w[1:], add_special_tokens=False).ids, "<i4").tobytes()
        plain = [w for w in words if w[0] != "\x00"] if odd else words
        pieces = [[w] if w.isalpha() else self.pieces(w) for w in plain]
        ranks = np.array(self.bpe("\x00".join([*chain.from_iterable(pieces), ""])), np.int64)
        ends = np.concatenate([[0], np.flatnonzero(self.last[ranks]) + 1]) * 4  # after each piece
        ends = ends[np.cumsum([0, *map(len, pieces)])].tolist()
        ids = self.ids[ranks].tobytes()
        self.known.update(zip(plain, [ids[a:b] for a, b in zip(ends, ends[1:])]))

    def encode(self, text: str) -> np.ndarray:
        ids = []
        for part in parts(text):
            words = self.split(part)
            if len(self.known) > KNOWN_WORDS:
                self.known = dict(islice(self.known.items(), LASTING_WORDS))
            if new := list(set(words).difference(self.known)):
                self.learn(new)
            ids += map(self.known.__getitem__, words)
        return np.frombuffer(b"".join(ids), "<i4")

    def spelled_out(self, words: pa.Array) -> tuple[str, np.ndarray]:
        """The pieces of plain words without apostrophes, each with a NUL after it, and how many each word has."""
        codes = np.frombuffer(text_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4")
        kind = self.kinds[codes]
        last = np.append((kind[1:] != kind[:-1]) | (kind[1:] == 2), True)  # each digit is a piece
        ends = np.cumsum(pc.utf8_length(words).to_numpy(), dtype=np.int64)
        last[ends - 1] = True
        text = np.insert(codes, np.flatnonzero(last) + 1, 0).tobytes().decode("utf-32-le")
        return text, np.diff(np.cumsum(last)[ends - 1], prepend=0)

    def encode_plain(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of texts in which all characters are plain."""
        # trimmed, as Arrow's split may read on behind a text that ends with a space
        split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
        places = split.flatten().dictionary_encode()
        words, places = places.dictionary, places.indices.to_numpy()
        odd = pc.or_(pc.match_substring(words, "'"), pc.equal(words, "")).to_numpy(zero_copy_only=False)
        text, count = self.spelled_out(words.filter(pa.array(~odd))) if not odd.all() else ("", np.empty(0, np.int64))
        pieces = [self.words(w) for w in words.filter(pa.array(odd)).to_pylist()]
        text += "".join(p + "\x00" for p in chain.from_iterable(pieces))
        ranks = np.array(self.bpe(text), np.int64)
        ends = np.append(0, np.flatnonzero(self.last[ranks]) + 1)[np.cumsum([*count, *map(len, pieces)], dtype=np.int64)]
        start, size = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        order = np.argsort(odd, kind="stable")  # of the words in ``text``
        size[order] = np.diff(ends, prepend=0)
        start[order] = ends - size[order]
        sizes = size[places]
        bounds = np.append(0, np.cumsum(sizes))
        ids = self.ids[ranks][np.repeat(start[places] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        bounds = bounds[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64))].tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. NULL is empty."""
        texts = texts.fill_null("")
        held = texts.to_pylist()
        plain = np.array([self.by_kind and len(t) <= PART and bool(self._plain(t)) and not any(m in t for m in self.marks)
                          for t in held], bool)
        ids = iter(self.encode_plain(texts.filter(pa.array(plain))) if plain.any() else [])
        return [next(ids) if p else self.encode(t) for p, t in zip(plain, held)]


class ByteEncoder:
    """Byte-level BPE by a rank file (base64 token and rank per line). Marks such as an end-of-text string are plain text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}
        self.encode_part = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        tokens = {r: t for t, r in ranks.items()}
        self.spelling = [tokens.get(r, b"") for r in range(max(tokens) + 1)]

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.array(self.encode_part(p), "<i4") for p in parts(text)])


class PieceEncoder:
    """BPE on raw text with a space put before it (a ``sentencepiece`` file)."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any("\u2581" in n.lstrip("\u2581") for n in names):
            raise ValueError(f"the pieces of {path} span words, so long texts cannot be cut")
        self.spelling = [bytes([int(n[3:5], 16)]) if self.library.is_byte(i) else n.replace("\u2581", " ").encode()
                         for i, n in enumerate(names)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, long ones part by part; the library puts back the space that each later part begins with."""
        ids = [self.library.encode(p[i > 0:], num_threads=1) for i, p in enumerate(parts(text))]
        return np.concatenate([np.array(x, "<i4") for x in ids])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)
