"""A plain-Python reading of landed files, used to check the Spark loaders line by line."""

from __future__ import annotations

import csv
import io
import re
import unicodedata

import pandas as pd


def encoding_of(lines: list[bytes], first_line: bytes) -> str:
    if first_line.startswith(b"\xef\xbb\xbf"):
        return "utf-8"
    if not any(b >= 0x80 for line in lines for b in line):
        return "ascii"

    def valid(b):
        try:
            b.decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False

    if all(valid(line) for line in lines):
        return "utf-8"
    if any(not valid(line) and any(0x80 <= b <= 0x9F for b in line) for line in lines):
        return "windows-1252"
    return "iso-8859-1"


def decode(line: bytes, encoding: str, first: bool) -> str:
    if encoding in ("utf-8", "ascii"):
        text = line.decode("utf-8", errors="replace")
    elif encoding == "windows-1252":
        text = "".join(bytes([b]).decode("cp1252", errors="strict") if _cp1252_defined(b) else chr(b) for b in line)
    else:
        text = line.decode("latin-1")
    if first and text.startswith("﻿"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    return text


def _cp1252_defined(b: int) -> bool:
    try:
        bytes([b]).decode("cp1252")
        return True
    except UnicodeDecodeError:
        return False


def identifier(header: str) -> str:
    k = header.replace("(%)", "_pct")
    k = "".join(c for c in unicodedata.normalize("NFD", k) if not unicodedata.combining(c)).lower()
    k = re.sub("[^a-z0-9]+", "_", k)
    return k.strip("_")


def files(landing: pd.DataFrame, folder: str | None, suffix: str):
    """Yield (path, [(line_no, text)]) for matching files, decoded in their detected charset."""
    for path, group in landing.sort_values(["file_path", "line_no"]).groupby("file_path"):
        if (folder and not path.startswith(folder)) or not path.endswith(suffix):
            continue
        raw = [bytes(b) for b in group.line]
        first = bytes(group[group.line_no == 1].line.iloc[0]) if (group.line_no == 1).any() else b""
        enc = encoding_of(raw, first)
        yield path, [(int(n), decode(bytes(b), enc, int(n) == 1)) for n, b in zip(group.line_no, group.line)]


def split_csv(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text), delimiter=",", quotechar='"'), [""])
