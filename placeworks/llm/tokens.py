"""Token ids of whole texts, with each word's ids kept for its next use.

The tokenizer drops white space and never joins characters across it, so a text's ids are its words'
ids behind one another. The marks behind a word stand apart from it in the same way. Most words return, so
texts are split and their different words told apart on Arrow columns, and only new ones are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

KEPT_WORDS = 600_000
END_ID = 1
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TAIL = r"(?P<tail>[!-/:-@\[-`{-~]*)$"
#: Splitting takes these for white space, the tokenizer does not.
_ODD_SPACES = "[\x1c-\x1f]"
_JOINED = 64
_TEXT_BYTES = 1 << 22


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Stretches of ``values`` behind one another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class WordEncoder:
    """Encodes texts as arrays of unsigned 32-bit ids; ``source`` is a tokenizer file's content."""

    def __init__(self, source: str):
        self.source, self.tokenizer = source, Tokenizer.from_str(source)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = token.endswith("</w>")
        self._forget()

    def __reduce__(self):
        return WordEncoder, (self.source,)

    def _forget(self) -> None:
        """The ids of known words lie behind one another; ``known`` gives a word's number."""
        self.known: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, words: list[str], joined: bool) -> None:
        """Add words; those of letters only are ``joined``, encoded many at a time and told apart by word ends."""
        step, ids, lengths = _JOINED if joined else 1, [self.ids], [self.lengths]
        groups = [words[i:i + step] for i in range(0, len(words), step)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encoded):
            found = [np.array(encoding.ids, np.uint32)]
            ends = np.flatnonzero(self.ends_word[found[0]]) + 1
            if len(group) == 1:
                size = np.array([len(found[0])])
            elif len(ends) == len(group):
                size = np.diff(ends, prepend=0)
            else:  # a letter that lower-cases to several characters, say
                found = [self._encode(w) for w in group]
                size = np.array([len(f) for f in found])
            ids += found
            lengths.append(size)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)

    def _numbers(self, words: pa.Array, letters: np.ndarray) -> np.ndarray:
        """The number of each word; ``letters`` tells which consist of letters alone."""
        texts = words.to_pylist()
        found = list(map(self.known.get, texts))
        if None in found:
            new = [(texts[i], letters[i]) for i, n in enumerate(found) if n is None]
            for joined in (True, False):
                self._learn([t for t, of_letters in new if of_letters == joined], joined)
            found = list(map(self.known.get, texts))
        return np.array(found, np.int64)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words behind one another, and how many each has."""
        stem = pc.ascii_rtrim(words, characters=_MARKS)
        stem = pc.if_else(pc.string_is_ascii(stem), pc.ascii_lower(stem), stem)
        letters = pc.utf8_is_alpha(stem)
        parted = pc.or_(letters, pc.equal(stem, ""))
        tail = pc.if_else(parted, pc.struct_field(pc.extract_regex(words, _TAIL), "tail"), "")
        stem = pc.if_else(parted, stem, words)
        both = pa.chunked_array([stem, tail]).dictionary_encode().combine_chunks()
        different = both.dictionary
        numbers = self._numbers(different, pc.utf8_is_alpha(different).to_numpy(zero_copy_only=False))[both.indices.to_numpy()]
        numbers = numbers.reshape(2, -1).T.ravel()  # each stem and its tail
        starts = np.cumsum(self.lengths) - self.lengths
        lengths = self.lengths[numbers]
        return _gather(self.ids, starts[numbers], lengths), lengths.reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids, without special tokens; null counts as empty."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, _ODD_SPACES)
        split = pc.utf8_split_whitespace(pc.if_else(odd, "", texts))
        words = split.flatten().dictionary_encode()
        ids, lengths = self._words(words.dictionary)
        at = words.indices.to_numpy()
        used = lengths[at]
        ends = np.concatenate([[0], np.cumsum(used)])[np.cumsum(pc.list_value_length(split).to_numpy())]
        found = np.split(_gather(ids, (np.cumsum(lengths) - lengths)[at], used), ends[:-1])
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist():
            found[i] = self._encode(texts[i].as_py())
        return found


def shared_encoder(spark: SparkSession, path: str | None = None) -> Broadcast[WordEncoder]:
    """The encoder of a tokenizer file, by default the word tokenizer in the folder TOKENIZER_DIR names.

    Each worker process receives a broadcast value once and keeps it, so words stay known from task to task.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(WordEncoder(f.read()))


def id_bytes(words: WordEncoder) -> int:
    """Bytes that hold any id of the tokenizer."""
    return 2 if words.tokenizer.get_vocab_size() <= 1 << 16 else 4


def document_ids(texts: pa.Array, words: WordEncoder) -> Iterator[np.ndarray]:
    """Each document's ids with the end id behind them."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):  # some megabytes at a time, a long text alone
        n = max(1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _TEXT_BYTES, "right")) - at)
        for ids in words.encode(texts.slice(at, n)):
            yield np.append(ids, np.uint32(END_ID))
        at += n
