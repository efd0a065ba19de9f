"""Encoding texts piece by piece with a cache of pieces seen before.

For tokenizers whose tokens never reach across a border between pieces, the ids of a text
are the ids of its pieces in a row. Natural text repeats its words, so most pieces need no
tokenizer call.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

# Words that a task keeps, at about 250 bytes each.
CACHED_WORDS = 1_000_000
LONGEST_CACHED = 40
# Characters of text split into pieces at once, and pieces given to the tokenizer at once.
CHARS_AT_ONCE = 500_000
PIECES_AT_ONCE = 2_000


def text_groups(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in order, in groups of bounded length; null is empty."""
    group, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


class PieceCache:
    """Ids of pieces as little-endian unsigned 32-bit bytes; ``encode`` gives ids per piece.

    Short pieces stay known; a full store starts again with those of the texts at hand.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], limit: int = CACHED_WORDS) -> None:
        self.encode = encode
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of every text, given as its pieces in order."""
        known = self.known
        met = set().union(*texts)
        new = [p for p in met if p not in known]
        found: dict[str, bytes] = {}
        for i in range(0, len(new), PIECES_AT_ONCE):
            part = new[i : i + PIECES_AT_ONCE]
            found.update((p, struct.pack(f"<{len(x)}I", *x)) for p, x in zip(part, self.encode(part)))
        if len(known) + len(found) > self.limit:
            known = self.known = {p: known[p] for p in met if p in known}
        known.update(found)
        result = [np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype="<u4") for pieces in texts]
        for piece in found:
            if len(piece) > LONGEST_CACHED:
                del known[piece]
        return result


# Visible characters up to the end of Latin Extended-B: each is its own composed form.
_LATIN = re.compile("[!-~\u00a1-\u024f]+")
# Byte-level models write a byte that is a visible Latin-1 character as itself and number the
# others from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def splitting_pattern(definition: dict) -> regex.Pattern | None:
    """The pattern of the parts of a word, for byte-level tokenizers that lower the case first.

    None for tokenizers whose definition has other steps.
    """
    steps = [x["type"] for x in (definition["normalizer"] or {}).get("normalizers", [])]
    splits = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in splits] != ["Split", "ByteLevel"]:
        return None
    split, signs = splits
    keeps_matches = split["behavior"] == "Removed" and split["invert"] and "Regex" in split["pattern"]
    if not keeps_matches or signs["add_prefix_space"] or signs["use_regex"]:
        return None
    return regex.compile(split["pattern"]["Regex"])


class PartIds(dict):
    """Ids of parts of words as bytes, given by a byte-level model when a part is first met."""

    def __init__(self, model) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, part: str) -> bytes:
        signs = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return _keep(self, part, [x.id for x in self.model.tokenize(signs)])


class WordIds(dict):
    """Ids of words without space, tab or line break as little-endian unsigned 32-bit bytes.

    Most of a tokenizer's time goes into normalising and splitting. Where the definition
    allows it, words of Latin letters are split here and only their parts, which repeat more
    often than words do, go to the tokenizer's model. All other words take its usual way,
    also those that hold the name of a special token, which has an id of its own.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.pattern = splitting_pattern(json.loads(definition))
        self.added = [token["content"] for token in json.loads(definition).get("added_tokens") or ()]
        self.parts = PartIds(self.tokenizer.model)

    def __missing__(self, word: str) -> bytes:
        if self.pattern is None or not _LATIN.fullmatch(word) or any(token in word for token in self.added):
            return _keep(self, word, self.tokenizer.encode(word, add_special_tokens=False).ids)
        ids = b"".join(map(self.parts.__getitem__, self.pattern.findall(word.lower())))
        return _keep(self, word, ids)

    def of_text(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<u4")


def _keep(known: dict[str, bytes], piece: str, ids: Sequence[int] | bytes) -> bytes:
    """Store short pieces; a full store starts again."""
    found = ids if isinstance(ids, bytes) else struct.pack(f"<{len(ids)}I", *ids)
    if len(piece) <= LONGEST_CACHED:
        if len(known) >= CACHED_WORDS:
            known.clear()
        known[piece] = found
    return found


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The ids of a tokenizer's words, which the tasks of one Python worker share."""
    return WordIds(definition)
