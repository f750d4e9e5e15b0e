"""Read public tokenizer files and split texts the way those files declare.

Both supported files keep special tokens as plain strings that are matched before
anything else, cut the rest of a text into words with a pattern, and apply byte-pair
merges inside each word only. Words repeat, so an encoder remembers the packed ids of
the words it has seen; the memory is bounded and only saves time.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex

# White space as Unicode defines the property; Python's own \s has four control characters more.
SPACES = "\t-\r \x85\xa0  -     　"

CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED = 48

ASTRAL = re.compile("[\U00010000-\U0010ffff]")


@lru_cache(maxsize=None)
def _category_class(initial: str, last: int) -> str:
    """Character ranges, for use inside [...], of all code points whose category starts with ``initial``."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, last + 1)]))
    runs = regex.findall(rf"\p{{{initial}}}+", points)
    return "".join(f"{run[0]}-{run[-1]}" for run in runs)


@lru_cache(maxsize=None)
def _patterns(template: str) -> tuple[re.Pattern, re.Pattern]:
    """The pattern for texts within the basic plane, and the slower one for all texts."""
    return tuple(
        re.compile(template.format(L=_category_class("L", last), N=_category_class("N", last), S=SPACES))
        for last in (0xFFFF, sys.maxunicode)
    )


SPACED_WORDS = CONTRACTIONS + "| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
BARE_WORDS = CONTRACTIONS + "|[{L}]+|[{N}]|[^{S}{L}{N}]+"


def split_words(text: str, template: str) -> list[str]:
    plain, full = _patterns(template)
    return (full if ASTRAL.search(text) else plain).findall(text)


@lru_cache(maxsize=None)
def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=None)
def _byte_table() -> dict[int, str]:
    return dict(enumerate(byte_letters()))


def spell(word: str) -> str:
    """The word's UTF-8 bytes in the letters of a byte-level vocabulary."""
    if word.isascii() and word.isprintable():
        return word.replace(" ", byte_letters()[32])
    return word.encode("utf-8", "surrogatepass").decode("latin-1").translate(_byte_table())


@lru_cache(maxsize=None)
def _rare_characters() -> re.Pattern:
    unassigned = "".join(c for c in map(chr, [*range(0xD800), *range(0xE000, 0x10000)]) if unicodedata.category(c) == "Cn")
    return re.compile(f"[\U00010000-\U0010ffff{unassigned}]")


class WordIds(dict):
    """Packed ids by word; computes missing ones and forgets all when full."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        packed = self.encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed


class TextEncoder:
    """Encode whole texts to packed little-endian ids of ``width`` bytes each.

    The stretches between special tokens are normalized and cut into words as the file says;
    ``encode_word`` gives the packed ids of one word. ``encode_rare``, where given, encodes the
    whole texts that hold characters outside the basic plane or without a settled category.
    """

    def __init__(
        self,
        spec: dict,
        encode_word: Callable[[str], bytes],
        width: int = 4,
        encode_rare: Callable[[str], bytes] | None = None,
    ):
        self.width = width
        self.encode_rare = encode_rare
        self.special = {t["content"]: t["id"].to_bytes(width, "little") for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")
        bare = spec["pre_tokenizer"]["type"] == "Sequence"
        self.template = BARE_WORDS if bare else SPACED_WORDS
        self.normalize = fold_case if spec["normalizer"] else str
        self.words = WordIds(encode_word)

    def _stretch(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, split_words(self.normalize(text), self.template)))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.encode_rare and _rare_characters().search(text):
            return self.encode_rare(text)
        if "<|" not in text:
            return self._stretch(text)
        parts = self.special_pattern.split(text)
        return b"".join(self.special[p] if k % 2 else self._stretch(p) for k, p in enumerate(parts))


def fold_case(text: str) -> str:
    """Compose (NFC), then lower-case letter by letter, so a final capital sigma gets no special form."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def read_spec(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@lru_cache(maxsize=4)
def library_encoder(path: str, width: int = 4) -> TextEncoder:
    """An encoder whose words go through the tokenizers library's own merge model."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, code = tokenizer.model, {2: "H", 4: "I"}[width]

    def encode_word(word: str) -> bytes:
        return array(code, [t.id for t in model.tokenize(spell(word))]).tobytes()

    def encode_rare(text: str) -> bytes:
        return array(code, tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    return TextEncoder(read_spec(path), encode_word, width, encode_rare)
