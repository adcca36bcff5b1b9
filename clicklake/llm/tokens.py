"""Token ids of whole texts, each word encoded once.

A tokenizer spends microseconds on a word, and a corpus repeats its words.
Texts are cut before single spaces, the distinct pieces go through the
tokenizer, and their ids are put together again. The cut is exact for
tokenizers that never join a non-space character and a following space in one
token, which holds for byte-level BPE and for BPE that drops white space.
Letters and the punctuation or line break after them are cut too: they never
share a token either, and the words left are far fewer. Some letters aren't cut
from what follows, since the tokenizer's normalizer turns them into a letter and
a mark, and the mark may belong with the punctuation. Where white space is
dropped, line breaks are also cut from the letters after them.
New words of plain letters go to the tokenizer's model directly, since its
normalizer and pre-tokenizer only turn them into other letters one by one.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clicklake.llm.tables import offsets_of

START = "\ue000"  # begins a piece that has no space before it
HELD = "\ue001"  # stands for a space that must not be cut at
PUNCTUATION = "\n!\"#$%&'()*+,-./:;=?@[\\]^`{}~"  # what letters before it are cut from
BLANKS = ["a1.", " a1.", "a 1.", "a1 .", "a1. ", "\na\n 1\t\n.  "]  # encode alike if white space is dropped
BETWEEN = " 0"  # one token that no piece without digits holds
UNSAFE = re.compile(rf"^$|[\d<{HELD}]|^{START}\w")  # pieces that are encoded alone
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")  # letters that never merge with the next one when normalized
SLICE_BYTES = 2_000_000
CAPACITY = 400_000  # words that an encoder keeps


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def marked_letters(tokenizer: Tokenizer) -> str:
    """Letters that end with something else than a letter once normalized."""
    if tokenizer.normalizer is None:
        return ""
    letters = (c for c in map(chr, range(0x110000)) if c.isalpha() and (unicodedata.decomposition(c) or len(c.lower()) > 1))
    return "".join(c for c in letters if not tokenizer.normalizer.normalize_str(c)[-1:].isalpha())


def letter_codes(tokenizer: Tokenizer) -> tuple[str, dict[int, str]] | None:
    """What the tokenizer's model reads for the space before a word, and for each of its plain letters.

    None if the model doesn't get such words whole and letter by letter.
    """

    def split(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    letters = "".join(c for c in map(chr, range(0x100)) if LETTERS.match(c))
    codes = {ord(c): "".join(split(c)) for c in letters}
    space = "".join(split(" a")).removesuffix(codes[ord("a")])
    added = any(LETTERS.fullmatch(t.content.strip()) for t in tokenizer.get_added_tokens_decoder().values())
    return None if added or split(" " + letters) != [space + letters.translate(codes)] else (space, codes)


class WordEncoder:
    """Encodes texts by way of a bounded cache of words.

    About ``capacity`` words are kept, in two halves. When the newer half is
    full, it replaces the older one, whose words are gone unless they were met
    since. They are encoded again when needed.
    """

    def __init__(self, path: str, capacity: int = CAPACITY):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.capacity = capacity
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marked = marked_letters(self.tokenizer)
        self.letters = letter_codes(self.tokenizer)
        self.drops_blanks = len({tuple(e.ids) for e in self.tokenizer.encode_batch_fast(BLANKS, add_special_tokens=False)}) == 1
        self.folds = self.letters is not None and all(c == self.letters[1][ord(chr(x).lower())] for x, c in self.letters[1].items())
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.ends = "[" + re.escape("".join(c for c in PUNCTUATION if c not in added)) + "]"
        between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.between = between[0] if len(between) == 1 else None

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: plain words by the model, others fifty in one call with a number between them.

        Pieces with digits or held spaces are encoded alone.
        """
        if self.letters:
            (space, codes), tokenize = self.letters, self.tokenizer.model.tokenize
            words = list(filter(LETTERS.fullmatch, pieces))
            for word in words:
                found = self.known.get(word.lower()) if self.folds else None
                self.known[word] = found or array("I", [t.id for t in tokenize(space + word.translate(codes))]).tobytes()
            pieces = [p for p in pieces if p not in self.known]
        alone = [p for p in pieces if self.between is None or UNSAFE.search(p)]
        texts = [p[1:] if p[:1] == START else " " + p for p in alone]
        self.known.update(zip(alone, self._plain([t.replace(HELD, " ") for t in texts])))
        pieces = [p for p in pieces if p not in self.known]
        texts = [p[1:] if p[:1] == START else " " + p for p in pieces]
        joined = [BETWEEN.join([*texts[i : i + 50], ""]) for i in range(0, len(texts), 50)]
        raw = b"".join(self._plain(joined))
        a = 0
        for piece, b in zip(pieces, np.flatnonzero(np.frombuffer(raw, "<u4") == self.between).tolist()):
            self.known[piece] = raw[4 * a : 4 * b]
            a = b + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text's ids start and end in it. A null text has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        private = pc.match_substring_regex(texts, f"[{START}{HELD}]")
        if pc.any(private).as_py():
            found = self._plain(texts.to_pylist())
            return np.frombuffer(b"".join(found), "<u4"), np.r_[0, np.cumsum([len(x) // 4 for x in found])].astype(np.int64)
        held = None if self.drops_blanks else pc.match_substring_regex(texts, r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}] ")
        if held is not None and pc.any(held).as_py():
            values = texts.to_pylist()
            for i in np.flatnonzero(held.to_numpy(zero_copy_only=False)):
                values[i] = re.sub(r"(?<=\s) ", HELD, values[i])
            texts = pa.array(values, pa.large_string())
        texts = pc.replace_substring_regex(texts, rf"(\pL)({self.ends})", rf"\1 {START}\2")
        if self.marked and pc.any(pc.match_substring_regex(texts, f"[{self.marked}]")).as_py():
            texts = pc.replace_substring_regex(texts, rf"([{self.marked}]) {START}({self.ends})", r"\1\2")
        if self.drops_blanks:
            texts = pc.replace_substring_regex(texts, r"\n(\pL)", "\n \\1")
        else:
            texts = pc.binary_join_element_wise(pa.scalar(START, texts.type), texts, pa.scalar("", texts.type))
        pieces = pc.split_pattern(texts, " ")
        coded = pc.dictionary_encode(pieces.flatten())
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        new = [w for w, x in zip(words, found) if x is None]
        if new:
            if len(self.known) > self.capacity // 2:
                self.older, self.known = self.known, {w: x for w, x in zip(words, found) if x is not None}
            self.known.update((w, self.older[w]) for w in new if w in self.older)
            self._learn([w for w in new if w not in self.known])
            found = [self.known[w] if x is None else x for w, x in zip(words, found)]
        coded = pa.array(found, pa.large_binary()).take(coded.indices)
        ends = offsets_of(coded) // 4
        ids = np.frombuffer(coded.buffers()[2] or b"", "<u4")[: ends[-1]]
        return ids, ends[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]


@lru_cache(maxsize=2)
def word_encoder(path: str, capacity: int = CAPACITY) -> WordEncoder:
    """The process's encoder of one tokenizer file."""
    return WordEncoder(path, capacity)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's."""
    n = len(bounds) - 1
    out = np.full(len(ids) + n, end_id, "<u4")
    bounds = bounds + np.arange(n + 1)
    keep = np.ones(len(out), bool)
    keep[bounds[1:] - 1] = False
    out[keep] = ids
    return out, bounds


def crc32(ids: np.ndarray) -> int:
    """Unsigned checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
