"""Splitting texts into words as a word-level BPE tokenizer file (``tokenizers`` JSON) prescribes."""

from __future__ import annotations

import json
import os
import unicodedata

import regex


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordSplitter:
    """The steps of a tokenizer file before its merges: special strings, normalising, cutting into words.

    Handles files that normalise by NFC, white space and lower case and then cut
    words by one pattern; others raise ValueError, as their counts would be wrong.
    """

    def __init__(self, definition: dict):
        steps = definition["normalizer"]["normalizers"]
        cut = definition["pre_tokenizer"]["pretokenizers"][0]
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or cut["type"] != "Split":
            raise ValueError("this tokenizer file normalises or cuts words in another way")
        self.words = regex.compile(cut["pattern"]["Regex"]).findall
        specials = [t["content"] for t in definition["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, specials)).encode() or rb"(?!)")

    @classmethod
    def from_json(cls, text: str) -> WordSplitter:
        return cls(json.loads(text))

    def split(self, text: str) -> list[str]:
        """Lower-case words of a text that holds no special string.

        No word spans white space, so a text may be split there first. White space only separates words, so its runs need no replacing. Capital
        sigma becomes the plain small one at a word's end too, as in the file's library.
        """
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words(text.lower())
