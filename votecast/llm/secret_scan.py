"""Secrets in texts, also where they stand encoded.

Each text starts a worklist of layers. A layer is searched for secrets, then
unwrapped: percent, backslash and character-reference escapes are replaced in
place, so that a secret may begin in plain text and go on encoded, and every
long base64 stretch, decompressed where needed, becomes a layer of its own. New
layers join the list until none is left. A layer whose text was already read for
the same stretch is not read again, which ends cycles. Each layer knows where its characters come
from, so every secret is reported by its place in the text as it stands.

Texts are handled one by one inside Arrow batches, without a shuffle.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Kind, pattern, the group whose length counts, and its least length.
KINDS = [
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
# Not a secret: an encoded stretch too large to be read.
UNREAD = "unread"
_ORDER = {kind: i for i, kind in enumerate([k[0] for k in KINDS] + [UNREAD])}

_TAIL = "%[89ABab][0-9A-Fa-f]"
# One match is one character: a percent-encoded UTF-8 sequence, a backslash escape or a character reference.
_ESCAPE = re.compile(
    f"(?:%[0-7][0-9A-Fa-f]|%[CDcd][0-9A-Fa-f]{_TAIL}|%[Ee][0-9A-Fa-f](?:{_TAIL}){{2}}|%[Ff][0-4](?:{_TAIL}){{3}})"
    r"|\\u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}"
    r"|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};")
# The shortest secret has 16 characters, which base64 writes with 22.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{22,}")
_CONTROL = re.compile(r"[\x00-\x08\x0E-\x1F\x7F]")
_PACKED = [(b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ\x00", lzma.LZMADecompressor)]


@dataclass
class Layer:
    """A text, how it was unwrapped, and where a stretch of it stands in the original."""

    text: str
    path: str
    place: Callable[[int, int], tuple[int, int]]


def _character(escape: str) -> str:
    if escape[0] == "%":
        code = bytes.fromhex(escape.replace("%", ""))
    elif len(escape) == 12:
        code = bytes.fromhex(escape[2:6] + escape[8:12])
    elif escape[0] == "&":
        code = int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1])
    else:
        code = int(escape[2:].strip("{}"), 16)
    try:
        if isinstance(code, int):
            return "�" if 0xD800 <= code < 0xE000 else chr(code)
        return code.decode("utf-8" if escape[0] == "%" else "utf-16-be")
    except (ValueError, OverflowError):
        return "�"


def _unescape(layer: Layer) -> Layer | None:
    """The layer with every escape replaced by its character, or None without escapes."""
    pieces, starts, ends, at = [], [], [], 0
    for m in _ESCAPE.finditer(layer.text):
        pieces += [layer.text[at:m.start()], _character(m[0])]
        at = m.end()
        starts.append(m.start())
        ends.append(at)
    if not starts:
        return None
    starts, ends = np.array(starts), np.array(ends)
    # Where each replaced character stands in the new text.
    new = starts - np.concatenate([[0], np.cumsum(ends - starts - 1)[:-1]])

    def before(position: int, edges: np.ndarray) -> int:
        """Old place of a new character: an edge of its escape, or counted on from the escape before it."""
        i = int(np.searchsorted(new, position, "right")) - 1
        if i < 0:
            return position
        return int(edges[i]) if new[i] == position else int(ends[i]) + position - int(new[i]) - 1

    def place(start: int, end: int) -> tuple[int, int]:
        last = before(end - 1, ends - 1)
        return layer.place(before(start, starts), last + 1)

    return Layer("".join([*pieces, layer.text[at:]]), layer.path + ">escape", place)


def _unpack(data: bytes, largest: int) -> tuple[bytes | None, str]:
    """``data`` without its compressed layers, and their number as text; None if it would be larger than ``largest``."""
    path, seen = "", set()
    while True:
        opener = next((make for magic, make in _PACKED if data.startswith(magic)), None)
        if opener is None and len(data) > 2 and data[0] == 0x78 and (data[0] * 256 + data[1]) % 31 == 0:
            opener = zlib.decompressobj
        digest = hashlib.sha256(data).digest()
        if opener is None or digest in seen:
            return data, path
        seen.add(digest)
        try:
            unpacked = opener().decompress(data, largest + 1)
        except (OSError, EOFError, lzma.LZMAError, zlib.error):
            return data, path
        if len(unpacked) > largest:
            return None, path
        data, path = unpacked, path + ">unpack"


def _decode(layer: Layer, start: int, end: int, largest: int) -> Layer | None:
    """The base64 stretch as a layer; None if it holds no text. A layer of path ``UNREAD`` is too large to be read."""
    body = layer.text[start:end].replace("-", "+").replace("_", "/")
    body = body[:len(body) - (len(body) % 4 == 1)]
    packed = base64.b64decode(body + "=" * (-len(body) % 4))
    data, path = _unpack(packed, largest)
    whole = layer.place(start, end)
    if data is None:
        return Layer("", UNREAD, lambda a, b: whole)
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    if _CONTROL.search(text):
        return None

    def place(a: int, b: int) -> tuple[int, int]:
        if path:
            return whole
        first = len(text[:a].encode())
        last = first + len(text[a:b].encode())
        return layer.place(start + first * 4 // 3, start + (last * 4 + 2) // 3)

    return Layer(text, layer.path + ">base64" + path, place)


def find_secrets(text: str, largest: int = 1 << 24) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, layers) of every secret by start, kind and end; places are in characters, the end exclusive.

    ``layers`` tells how the secret was unwrapped and is empty for one in plain sight.
    Unwrapping stops after ``largest`` characters in all: what is left is not passed over
    in silence but reported with the kind ``unread``.
    """
    found, seen, read = {}, set(), -len(text)
    work = deque([Layer(text, "", lambda start, end: (start, end))])
    while work:
        layer = work.popleft()
        whole = layer.place(0, max(1, len(layer.text)))
        read += len(layer.text)
        if layer.path == UNREAD or read > largest:
            found.setdefault((whole[0], _ORDER[UNREAD], whole[1]), layer.path if layer.path != UNREAD else "")
            continue
        for kind, pattern, group, least in KINDS:
            for m in pattern.finditer(layer.text):
                if m.end(group) - m.start(group) >= least:
                    start, end = layer.place(*m.span())
                    found.setdefault((start, _ORDER[kind], end), layer.path)
        children = [_unescape(layer)] if "%" in layer.text or "\\" in layer.text or "&#" in layer.text else []
        for m in _BASE64.finditer(layer.text):
            children.append(_decode(layer, m.start(), m.end(), largest))
        for child in children:
            if child is not None:
                mark = (hashlib.sha256(child.text.encode()).digest(), *child.place(0, max(1, len(child.text))), child.path == UNREAD)
                if mark not in seen:
                    seen.add(mark)
                    work.append(child)
    names = list(_ORDER)
    return [(names[kind], start, end, path[1:]) for (start, kind, end), path in sorted(found.items())]


_SECRET = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("layers", pa.string())])


@F.arrow_udf(from_arrow_type(pa.list_(_SECRET)))
def _secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = [[dict(zip(("kind", "start", "stop", "layers"), s)) for s in find_secrets(t.as_py())] if t.is_valid else [] for t in texts]
        yield pa.array(found, pa.list_(_SECRET))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, then ``secrets``: per secret its kind, ``start`` and ``stop`` in characters, and ``layers``.

    Null and empty texts have none. Repeated rows are scanned each for itself. A column named
    ``secrets`` is replaced. Long texts are read whole; see ``find_secrets`` for decoded parts beyond its bound.
    """
    return docs.withColumn("secrets", _secrets(F.col("text").cast("string")))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the ``documents`` table the secrets in plain sight, counted and digested, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")
    plain = F.filter("secrets", lambda s: (s.layers == "") & (s.kind != UNREAD))

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind, *_ in KINDS],
                        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
