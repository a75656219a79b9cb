"""Token ids of whole texts for tokenizers whose words don't depend on each other."""

from __future__ import annotations

import os
import string
import unicodedata
from threading import Timer

import numpy as np

from dendrite.llm.texts import TextSlice, byte_table, release_memory, words_of

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Places for remembered words, 16 bytes each. A new word takes the place of an
#: older one with the same lowest hash bits.
PLACES = 1 << 21
#: Ids of remembered words, 4 bytes each; then the memory starts afresh.
REMEMBERED_IDS = 8_000_000
#: After so long without a task the remembered words go.
IDLE_SECONDS = 3.0
_IN_WORD = byte_table(bytes(set(range(256)) - {ord(" "), ord("\n")}))
_CAPITAL = byte_table(string.ascii_uppercase.encode())
_LETTER = byte_table(string.ascii_letters.encode())
_STOP = byte_table(b".,")
#: Marks that may close a word; an apostrophe may also begin a token like 's.
_MARKS = string.punctuation.replace("'", "")


class _Spelling(dict):
    """Characters as a byte-level vocabulary writes them, for ``str.translate``."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__({ord(" "): " "})
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.bytes.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordTokenizer:
    """Encodes texts word by word and remembers each word's ids by its hash.

    Right for a byte-level tokenizer that ignores case, always splits at blanks,
    at line ends and between letters, digits and punctuation, and drops the
    blanks: a text's ids are then its words' ids on end. New words of letters,
    with or without closing marks, go to the vocabulary's merges together, with a
    digit between them whose id marks the seams; others take the whole way."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = CharDelimiterSplit(" ")
        self.spelling = _Spelling()
        self.seam = self.merges.encode("0", add_special_tokens=False).ids[0]
        self.known = np.zeros(PLACES, np.uint64)
        self.starts, self.counts = np.zeros(PLACES, np.uint32), np.zeros(PLACES, np.uint32)
        self.ids = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and the ids on end."""
        # a final sigma has no form of its own in the tokenizer's lower case
        lower = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower().split("\n")
        plain, spelled, others = [], [], []
        for i, word in enumerate(lower):
            core = word.rstrip(_MARKS)
            if core.isalpha():
                plain.append(i)
                spelled.append(core if len(core) == len(word) else f"{core} {word[len(core):]}")
            else:
                others.append(i)
        text = " 0 ".join([*spelled, ""]).translate(self.spelling)
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        seams = np.flatnonzero(ids == self.seam)
        apart = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        lists = [x.ids for x in apart]
        counts = np.concatenate([np.diff(seams, prepend=-1) - 1, np.array([len(x) for x in lists], np.int64)])
        ids = np.concatenate([np.delete(ids, seams), np.array([i for x in lists for i in x], np.uint32)])
        order = np.argsort(np.array(plain + others, np.int64))
        return counts[order], ids[_spans((np.cumsum(counts) - counts)[order], counts[order])]

    def encode(self, part: TextSlice) -> list[np.ndarray]:
        """Ids of each text of a slice."""
        if len(self.ids) > REMEMBERED_IDS:
            self.known[:] = 0
            self.ids = np.zeros(0, np.uint32)
        capital = _CAPITAL[part.data]
        capital[:-1] &= part.data[1:] < 128  # an accent may follow as a character of its own
        data = part.data + capital * np.uint8(32)
        # a mark that closes a word stands alone, so the word is learned once
        closing = _STOP[data[1:-1]] & _LETTER[data[:-2]] & ~_IN_WORD[data[2:]]
        words = words_of(data, part.offsets, _IN_WORD, np.flatnonzero(closing) + 1)
        place = (words.hashes & np.uint64(PLACES - 1)).astype(np.int64)
        starts, counts = self.starts[place].astype(np.int64), self.counts[place].astype(np.int64)
        missing = np.flatnonzero(self.known[place] != words.hashes)
        if len(missing):
            new, first, number = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
            at, raw = missing[first], data.tobytes()
            spans = zip(words.starts[at].tolist(), words.ends[at].tolist())
            made, ids = self._encode_words([raw[a:b].decode() for a, b in spans])
            begin = len(self.ids) + np.cumsum(made) - made
            self.ids = np.concatenate([self.ids, ids])
            starts[missing], counts[missing] = begin[number], made[number]
            # of new words with one place, the last stays in all three
            self.known[place[at]], self.starts[place[at]], self.counts[place[at]] = new, begin, made
        ids = self.ids[_spans(starts, counts)]
        bounds = np.concatenate([[0], np.cumsum(counts)])[words.rows]
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, on end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


_held: dict[str, WordTokenizer] = {}
_forgetting: list[Timer] = []


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker process's tokenizer for a file, with what earlier tasks learned."""
    while _forgetting:
        _forgetting.pop().cancel()
    if path not in _held:
        _held[path] = WordTokenizer(path)
    return _held[path]


def forget_when_idle(seconds: float = IDLE_SECONDS) -> None:
    """Drop all tokenizers unless one is asked for in the next seconds. The next
    task of the same stage begins at once and finds its words; later stages find
    the memory."""
    def forget() -> None:
        _held.clear()
        release_memory()

    timer = Timer(seconds, forget)
    timer.daemon = True
    _forgetting.append(timer)
    timer.start()
