"""Token ids of whole texts from a byte-level BPE vocabulary, with a word cache."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

CACHE_WORDS = 1_000_000
# Byte-level vocabularies write every byte as a character: printable ones of Latin-1 stand for themselves.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in PRINTABLE)}
# Plain Latin letters, then punctuation, then perhaps a line break and the next
# line's first word: the vocabulary's splitting rule always breaks between them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A space before other white space: the splitting rule doesn't join it to a word.
WIDE_GAP = re.compile(r" \s")
PARTS = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)(\n?)([{LETTERS}]*)([!-&(-/:-@\[-`{{-~]*)")


class WordTokenizer:
    """Ids of texts as little-endian 32-bit bytes, equal to encoding the text at once.

    A byte-level BPE vocabulary joins a single space to the word after it and
    never merges across words, so the ids of words can be remembered. Texts
    with other runs of white space or one of the vocabulary's added tokens, which
    may begin or end inside a word, and other kinds of vocabulary, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        rule = vocabulary.get("pre_tokenizer") or {}
        self.added = [token["content"] for token in vocabulary.get("added_tokens") or []]
        self.by_word = rule.get("type") == "ByteLevel" and rule.get("use_regex", True) and not rule.get("add_prefix_space")
        self.normalised = bool(vocabulary.get("normalizer"))
        self.model = self.tokenizer.model
        self.spaced: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def unsplit(self, text: str) -> bytes:
        """Ids of a text that the splitting rule leaves whole, straight from the merges."""
        if self.normalised:
            return self.whole(text)
        characters = text.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.model.tokenize(characters)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a space and a word; remembers them."""
        ids = self.spaced.get(word)
        if ids is None:
            parts = PARTS.fullmatch(word)
            if not parts:
                ids = self.whole(" " + word)
            elif parts[1] == word:
                ids = self.unsplit(" " + word)
            else:
                first, *others = parts.groups()
                ids = self._word(first) + b"".join([self._plain(x) for x in others if x])
            self.spaced[word] = ids
        return ids

    def _plain(self, part: str) -> bytes:
        """Ids of a part without a space before it."""
        key = "\0" + part
        ids = self.spaced.get(key)
        if ids is None:
            ids = self.spaced[key] = self.unsplit(part)
        return ids

    def ids(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.by_word or "\0" in text or WIDE_GAP.search(text) or any(token in text for token in self.added):
            return self.whole(text)
        if len(self.spaced) > CACHE_WORDS:
            self.spaced.clear()
        first, *words = text.split(" ")
        known = self.spaced.get
        rest = b"".join([known(word) or self._word(word) for word in words])
        return (self.whole(first) if first else b"") + rest


@lru_cache(maxsize=1)
def _tokenizer(path: str, changed: int) -> WordTokenizer:
    return WordTokenizer(path)


def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from one task to the next."""
    return _tokenizer(path, os.stat(path).st_mtime_ns)
