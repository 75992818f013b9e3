"""Scan of texts for secrets, also inside nested encodings.

A worklist starts with the text itself. Each layer is searched for secrets and for parts that
look encoded: URL escapes, Unicode escapes, base64, and what base64 holds in compressed form.
A part that decodes becomes a new layer, unless the same layer was seen before, until none is left.
Compressed parts are unpacked and scanned in chunks. Every layer knows where each of its characters comes from, so all findings are spans of the text.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Searches run on the letter case given; only the words before an assignment may be in either case.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_CHARS = 6

URL_PART = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_PART = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8})")
#: Characters of base64, also over lines of equal length.
BASE64_PART = re.compile(r"(?:[A-Za-z0-9+/_-]{56,}\r?\n)*[A-Za-z0-9+/_-]{16,}|(?:[A-Za-z0-9+/_-]{56,}\r?\n)+[A-Za-z0-9+/_-]+")
LINE_END = re.compile(r"\r?\n")
#: Text inside decoded bytes: the shortest secret has twelve characters.
READABLE = re.compile(
    rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){12,}"
)
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
#: Unpacked bytes that are held and scanned at a time, and how many come again with the next ones.
CHUNK = 2**18
OVERLAP = 2**13

Span = tuple[str, int, int]


class Run(NamedTuple):
    """A stretch of a layer: where it begins there, and its place in the original text.

    Characters of a copied stretch lie one by one from ``start``; those of a decoded one all stand for the whole place.
    """

    at: int
    start: int
    end: int
    copied: bool


@dataclass(frozen=True)
class Layer:
    """A decoded text that knows where each stretch of it comes from."""

    text: str
    runs: list[Run]

    def _run(self, at: int) -> Run:
        return self.runs[bisect_right(self.runs, at, key=lambda r: r.at) - 1]

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The place in the original text of the characters from ``start`` to ``end``."""
        first, last = self._run(start), self._run(end - 1)
        begin = first.start + (start - first.at if first.copied else 0)
        return begin, max(first.end if not first.copied else begin + 1, last.start + end - last.at if last.copied else last.end)

    def part(self, start: int, end: int, at: int) -> Iterator[Run]:
        """The runs between two characters, as they lie in a layer where these begin ``at``."""
        k = bisect_right(self.runs, start, key=lambda r: r.at) - 1
        while start < end and k < len(self.runs) and self.runs[k].at < end:
            run = self.runs[k]
            skipped = max(0, start - run.at)
            yield Run(at + run.at + skipped - start, run.start + (skipped if run.copied else 0), run.end, run.copied)
            k += 1


def find_secrets(text: str) -> Iterator[Span]:
    """Leftmost non-overlapping matches of each kind."""
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= ASSIGN_CHARS:
                yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def ordered(spans: set[Span] | list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _decompressed(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of compressed bytes in chunks; what comes before an error or a cut counts."""
    unpack = None
    try:
        for chunk in chunks:
            for at in range(0, len(chunk), 1024):
                data = chunk[at : at + 1024]
                if unpack is None:
                    kinds = {b"\x1f": lambda: zlib.decompressobj(31), b"x": zlib.decompressobj, b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor}
                    unpack = kinds[data[:1]]()
                while True:
                    out = unpack.decompress(data, CHUNK)
                    data = getattr(unpack, "unconsumed_tail", b"")
                    if out:
                        yield out
                    if unpack.eof:
                        return
                    if len(out) < CHUNK and not data:
                        break
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        pass


def _unpacked(raw: bytes) -> Iterator[bytes]:
    """Chunks of what compressed bytes hold in the end, however often they were compressed."""
    chunks, seen = iter([raw]), set()
    while True:
        first = next(chunks, b"")
        digest = hashlib.sha256(first).digest()
        if digest in seen:  # archives can hold themselves
            return
        seen.add(digest)
        chunks = chain([first], chunks)
        if not PACKED.match(first):
            yield from chunks
            return
        chunks = _decompressed(chunks)


def _texts(raw: bytes) -> Iterator[tuple[str, int, int]]:
    """Readable stretches of decoded bytes, plain or compressed, with their place there."""
    packed = PACKED.search(raw)
    while packed:
        before = b""
        for chunk in _unpacked(raw[packed.start() :]):
            for m in READABLE.finditer(before + chunk):
                yield m[0].decode("utf-8", "ignore"), packed.start(), len(raw)
            before = (before + chunk)[-OVERLAP:]
        packed = PACKED.search(raw, packed.start() + 1) if not before else None
    for m in READABLE.finditer(raw):
        yield m[0].decode("utf-8", "ignore"), *m.span()


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """The whole layer with its URL or Unicode escapes resolved."""
    text = layer.text
    for pattern, decode in (
        (URL_PART, lambda m: unquote_to_bytes(m).decode("utf-8", "replace")),
        (UNICODE_PART, lambda m: chr(int(m[2:], 16)) if int(m[2:], 16) <= 0x10FFFF else m),
    ):
        parts, runs, at, size = [], [], 0, 0
        for m in pattern.finditer(text):
            runs += layer.part(at, m.start(), size)
            size += m.start() - at
            runs.append(Run(size, *layer.span(*m.span()), False))
            parts += text[at : m.start()], decode(m[0])
            size += len(parts[-1])
            at = m.end()
        if parts:
            yield Layer("".join(parts) + text[at:], [*runs, *layer.part(at, len(text), size)])


def _decoded(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside this one."""
    if "%" in layer.text or "\\" in layer.text:
        yield from _unescaped(layer)
    for m in BASE64_PART.finditer(layer.text):
        part = LINE_END.sub("", m[0]).replace("-", "+").replace("_", "/")
        wrapped = len(part) < len(m[0])
        # A path or another word may come before the encoded part, so it can begin at any character.
        for skip in range(4):
            raw = binascii.a2b_base64(part[skip : skip + (len(part) - skip) // 4 * 4] + _padded(part[skip:]))
            for text, start, end in _texts(raw):
                first, last = (0, len(m[0])) if wrapped else (skip + start * 4 // 3, min(len(part), skip - (-end * 4 // 3)))
                yield Layer(text, [Run(0, *layer.span(m.start() + first, m.start() + last), False)])


def _padded(part: str) -> str:
    """The last, incomplete group of base64 characters, filled up; empty if it holds no byte."""
    rest = part[len(part) // 4 * 4 :]
    return rest + "=" * (4 - len(rest)) if len(rest) > 1 else ""


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets in the text as it stands, and those of all layers as spans of the text.

    Layers are opened one at a time, each before its neighbour, so that only the way down to one is held in memory.
    """
    base = list(find_secrets(text))
    found, seen = set(base), {hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()}
    work = [_decoded(Layer(text, [Run(0, 0, len(text), True)]))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        content = hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest()
        # The same text at another place is another layer; inside its own source it is a cycle.
        key = (content, layer.runs[0].start, layer.runs[-1].end) if layer.text else content
        if key in seen or content in seen:
            continue
        seen.add(key)
        found |= {(kind, *layer.span(start, end)) for kind, start, end in find_secrets(layer.text)}
        work.append(_decoded(layer))
    return ordered(base), ordered(found)


def scan_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets`` and ``base_secrets``: arrays of (kind, start, end), in code points, end exclusive.

    ``base_secrets`` are found in the text as it stands, ``secrets`` in any layer. Null and empty texts
    have none. Columns of these names are replaced, others carried along. Repeated rows
    stay, and an empty table gives an empty table.
    """
    kind = "array<struct<kind: string, start: long, end: long>>"

    @F.pandas_udf(f"base: {kind}, every: {kind}")
    def spans(texts: pd.Series) -> pd.DataFrame:
        names = ("kind", "start", "end")
        both = [scan(t or "") for t in texts]
        return pd.DataFrame({c: [[dict(zip(names, s)) for s in r[i]] for r in both] for i, c in enumerate(("base", "every"))})

    others = [f"`{c}`" for c in docs.columns if c not in ("secrets", "base_secrets")]
    whole = F.struct(*others).alias("row") if others else F.lit(None).alias("row")
    found = docs.select(whole, spans.asNondeterministic()(F.col("text").cast("string")).alias("found"))
    return found.select("row.*", F.col("found.every").alias("secrets"), F.col("found.base").alias("base_secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    found = scan_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base_secrets"), 256).alias("base_sha256"), joined("secrets").alias("spans"))
