"""A word-level BPE vocabulary file and how it cuts text into words.

The file is a ``tokenizers`` JSON whose model marks word ends. Text is put in
NFC, lower-cased and cut by the file's own split pattern; strings of special
tokens inside a text stand for themselves.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import regex


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it prints, else from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Vocabulary, merge ranks and word splitting; picklable, so that it can be broadcast."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or not split["invert"]:
            raise ValueError(f"{path} is not a lower-cased word vocabulary")
        model = spec["model"]
        self.suffix: str = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.merges: list[tuple[str, str]] = [tuple(m) for m in model["merges"]]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern: str = split["pattern"]["Regex"]
        self.symbols = byte_symbols()
        self._compile()

    def _compile(self) -> None:
        self._words = regex.compile(self.pattern).findall
        self._marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_words", "_marks")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._compile()

    def words(self, text: str) -> list[str]:
        """Words of a text without special tokens, normalised."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self._words(text.lower())

    def parts(self, text: str) -> Iterator[tuple[str | None, list[str]]]:
        """The text as (special token or None, words of the plain run before it)."""
        pieces = self._marks.split(text) if "<" in text or len(self.special) > 2 else [text]
        for at in range(0, len(pieces), 2):
            yield pieces[at + 1] if at + 1 < len(pieces) else None, self.words(pieces[at])

    def spell(self, word: str) -> list[str]:
        """A word's initial symbols: one for each byte, the last with the word-end mark."""
        symbols = [self.symbols[b] for b in word.encode("utf-8")]
        symbols[-1] += self.suffix
        return symbols


def word_bpe_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
