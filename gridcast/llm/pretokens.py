"""Splitting texts into the pieces that byte-level BPE encodes one by one, and reading vocabularies."""

from __future__ import annotations

import base64
import json
import os

from pyspark.sql import Column
from pyspark.sql import functions as F

# The vocabularies' split pattern; \s is every Unicode white space there, so it is named in full here.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
                 r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")


def pieces(text: Column) -> Column:
    """The text's pieces in order, as an array of strings; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(SPLIT_PATTERN), F.lit(0))


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files: the argument, or else what TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of vocabulary files, or set TOKENIZER_DIR")
    return folder


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64-encoded token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> dict[str, int]:
    """The characters by which JSON vocabularies write bytes: printable ones stand for themselves,
    the others, in order, for the code points from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_merges(path: str) -> tuple[dict[str, int], list[tuple[str, str]], list[str]]:
    """``(vocabulary, merges, special strings)`` of a JSON tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    return spec["model"]["vocab"], merges, [t["content"] for t in spec.get("added_tokens", [])]
