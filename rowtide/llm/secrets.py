"""Secrets in texts, also inside layers of encoding.

Each text is searched as it stands. Then every part that looks URL-encoded,
escaped, base64-encoded or compressed is unwrapped and searched in turn, until
nothing new appears; what is found is placed on the part of the text it came
from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Compressed data is searched in pieces of about so many bytes, each with the end of the one before.
#: Data packed in it are read on across its pieces.
PIECE = 1 << 24
OVERLAP = 1 << 20

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: An escaped character, also if its escape sign was escaped in turn any number of times.
_ESCAPE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})|(?<!\\)\\++(?:u005[Cc]|x5[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
#: Base64 may go on after a line break, which may be written as an escape.
_BREAK = re.compile(r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+")
_PACKED = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}+(?:{_BREAK.pattern}[A-Za-z0-9+/_-]++)*+")
#: ASCII characters of two bytes each.
_WIDE = re.compile(r"(?:[\x01-\x7f]\0){7,}[\x01-\x7f]?")
#: How gzip and zlib data begin among bytes, and in text, where "x^" is likely a power.
_COMPRESSED = {True: re.compile(r"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]"), False: re.compile(r"\x1f\x8b\x08|x[\x01\x9c\xda]")}
#: What may go on after a piece ends: an escape, a break in base64 and the base64 behind it, characters of two bytes.
_OPEN_ESCAPE = re.compile(r"(?:%(?:25)*+[0-9A-Fa-f]?|(?<!\\)\\++(?:u005[Cc]|x5[Cc])*+(?:u[0-9A-Fa-f]{0,3}|x[0-9A-Fa-f]?)?)\Z")
_OPEN_BREAK = re.compile(r"[ \t\r\n\\rn]*+\Z")
_MORE_PACKED = re.compile(rf"[A-Za-z0-9+/_-]*+(?:{_BREAK.pattern}[A-Za-z0-9+/_-]++)*+")
_MORE_WIDE = re.compile(r"(?:[\x01-\x7f]\0)*+")

#: Where a stretch of an unwrapped text came from.
Place = Callable[[int, int], tuple[int, int]]
#: Reads on after the end of a piece: gives the next part and what reads on after that, or None at the end.
#: It keeps no part, and gives the same again when called again.
More = Callable[[], "tuple[str, More | None] | None"]
#: A text under one layer of encoding, its place, what follows it, and whether its characters are bytes.
Layer = tuple[str, Place, "More | None", bool]


def scan(text: str) -> list[tuple[int, int, int]]:
    """Secrets of a text as (start, number of the kind, end), leftmost first within a kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def _replace(text: str, pattern: re.Pattern[str], plain: Callable[[re.Match[str]], str]) -> tuple[str, Place]:
    """Put one character or none for each match."""
    parts, firsts, origins, ends, size = [], [0], [0], {}, 0
    for m in pattern.finditer(text):
        parts += [text[origins[-1]:m.start()], plain(m)]
        size += len(parts[-2]) + len(parts[-1])
        firsts.append(size)
        origins.append(m.end())
        ends[m.start()] = m.end()
    parts.append(text[origins[-1]:])

    def origin(at: int) -> int:
        k = bisect_right(firsts, at) - 1
        return origins[k] + at - firsts[k]

    def place(start: int, end: int) -> tuple[int, int]:
        last = origin(end - 1)
        return origin(start), ends.get(last, last + 1)

    return "".join(parts), place


def _then(more: More | None, held: str, step: Callable[[str], tuple[str, str | None]]) -> More | None:
    """Unwrap what follows; ``step`` gives the unwrapped text and what to hold for the next part, None at the end."""
    def read() -> tuple[str, More | None] | None:
        got = more()
        if got is None:
            return (step(held)[0], None) if held else None
        plain, left = step(held + got[0])
        return plain, None if left is None else _then(got[1], left, step)

    return more and read


def _unescape(text: str) -> tuple[str, str]:
    cut = _OPEN_ESCAPE.search(text)
    end = cut.start() if cut else len(text)
    return _ESCAPE.sub(_escaped, text[:end]), text[end:]


def _escaped(m: re.Match[str]) -> str:
    return chr(int(m[m.lastindex], 16))


def _decode(run: str) -> str:
    """Bytes of base64 without breaks, as far as they are complete."""
    run = run[:len(run) - (len(run) % 4 == 1)].replace("-", "+").replace("_", "/")
    return base64.b64decode(run + "=" * (-len(run) % 4)).decode("latin-1")


def _decode_on(text: str) -> tuple[str, str | None]:
    m = _MORE_PACKED.match(text)
    run = _BREAK.sub("", m[0])
    if not _OPEN_BREAK.match(text, m.end()):
        return _decode(run), None
    whole = len(run) // 4 * 4
    return _decode(run[:whole]), run[whole:] + text[m.end():]


def _narrow_on(text: str) -> tuple[str, str | None]:
    end = _MORE_WIDE.match(text).end()
    return text[:end:2], text[end:] if len(text) - end < 2 else None


def _slices(text: str, start: int, more: More | None) -> More:
    """A text from ``start`` on, in small parts, and then what follows it."""
    def read() -> tuple[str, More | None] | None:
        if start < len(text):
            return text[start:start + 4096], _slices(text, start + 4096, more)
        return more and more()

    return read


def _inflate_on(stream, more: More | None) -> More | None:
    """What a decompressor makes of the data that follow, as far as they are valid."""
    def read() -> tuple[str, More | None] | None:
        got = more()
        if got is None:
            return None
        own, parts, after = stream.copy(), [], got[1]
        for k in range(0, len(got[0]), 256):
            try:
                parts.append(own.decompress(got[0][k:k + 256].encode("latin-1", "replace")))
            except zlib.error:
                after = None
                break
            if own.eof:
                break
        return b"".join(parts).decode("latin-1"), _inflate_on(own, after)

    return None if stream.eof else more and read


def _inflate(text: str, start: int, more: More | None) -> Iterator[tuple[str, int, More | None]]:
    """Pieces of what is compressed from ``start`` on, as far as it is valid.

    With each comes where the data read for it end in ``text``, and what follows it.
    Data that turn out invalid within their first piece give nothing: they only
    look compressed, or have been changed. Data cut short are read to their end.
    """
    stream, held, parts, size, end = zlib.decompressobj(47), "", [], 0, start
    while end < len(text) and not stream.eof:
        try:
            parts.append(stream.decompress(text[end:end + 256].encode("latin-1", "replace")).decode("latin-1"))
        except zlib.error:
            if not held:
                return
            more = None
            break
        end = min(end + 256, len(text)) - len(stream.unused_data)
        size += len(parts[-1])
        if size >= PIECE:
            held = "".join([held, *parts])
            yield held, end, _inflate_on(stream, _slices(text, end, more))
            held, parts, size = held[-OVERLAP:], [], 0
    following = _inflate_on(stream, more)
    while following and (got := following()):
        parts.append(got[0])
        following = got[1]
        size += len(parts[-1])
        if size >= PIECE:
            held = "".join([held, *parts])
            yield held, end, following
            held, parts, size = held[-OVERLAP:], [], 0
    if size:
        yield "".join([held, *parts]), end, None


def _unpack(run: str, more: More | None) -> Iterator[Layer]:
    """What a base64 run holds, with a character for each byte.

    A name or path before the data may shift it, so it is read from each of the first four characters.
    """
    run, unbroken = _replace(run, _BREAK, lambda _: "")
    for shift in range(4):
        def place(start: int, end: int, shift: int = shift) -> tuple[int, int]:
            return unbroken(shift + start * 4 // 3, min(shift - (-end * 4 // 3), len(run)))

        end = len(run) - (len(run) - shift) % 4 if more else len(run)
        yield _decode(run[shift:end]), place, _then(more, run[end:], _decode_on), True


def _layers_in(text: str, more: More | None = None, raw: bool = False) -> Iterator[Layer]:
    """The text without its escapes, and each packed, compressed or wide part of it, unwrapped by one layer.

    Secrets are ASCII, so each byte may stand for a character of its own, in any encoding. A part
    that goes on after the text is read on, unless it starts where the next piece will hold it too.
    """
    def on(m: re.Match[str]) -> More | None:
        return more if m.start() < len(text) - OVERLAP else None

    if _ESCAPE.search(text):
        cut = _OPEN_ESCAPE.search(text) if more else None
        end = cut.start() if cut else len(text)
        yield *_replace(text[:end], _ESCAPE, _escaped), _then(more, text[end:], _unescape), raw
    if "\0" in text:
        for m in _WIDE.finditer(text):
            def wide(start: int, end: int, first: int = m.start()) -> tuple[int, int]:
                return first + 2 * start, first + 2 * end - 1
            whole = len(m[0]) // 2 * 2
            follows = on(m) if m.end() == len(text) else None
            yield m[0][:whole if follows else None:2], wide, _then(follows, m[0][whole:], _narrow_on), raw
    for m in _COMPRESSED[raw].finditer(text):
        for piece, end, following in _inflate(text, m.start(), on(m)):
            yield piece, lambda _, __, span=(m.start(), end): span, following, True
    for m in _PACKED.finditer(text):
        follows = on(m) if more and _OPEN_BREAK.match(text, m.end()) else None
        for plain, place, following, _ in _unpack(m[0], follows and _slices(text, m.end(), follows)):
            yield plain, lambda start, end, first=m.start(), place=place: tuple(first + x for x in place(start, end)), following, True


def _key(text: str, more: More | None = None) -> bytes:
    """Stands for a layer, so that large ones need not be kept."""
    digest = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16)
    while more and (got := more()):
        digest.update(got[0].encode("utf-8", "surrogatepass"))
        more = got[1]
    return digest.digest()


def find(text: str) -> list[tuple[int, int, int, bool]]:
    """All secrets as (start, kind, end, whether it stands there unencoded), each once.

    Equal layers are searched once, and what they hold is placed wherever they occur.
    """
    plain = set(scan(text))
    top = _key(text)
    found = {top: set(plain)}
    outside: dict[bytes, list[tuple[bytes, Place]]] = {top: []}
    work = [(top, _layers_in(text))]
    while work:
        layer, layers = work[-1]
        inner, place, more, raw = next(layers, (None,) * 4)
        if inner is None:
            work.pop()
            continue
        key = _key(inner)
        if more and key in found:  # equal pieces may go on differently
            key = _key(inner, more)
        if key not in found:
            found[key], outside[key] = set(scan(inner)), []
            work.append((key, _layers_in(inner, more, raw)))
        outside[key].append((layer, place))
    moves = [(layer, x) for layer, own in found.items() for x in own]
    while moves:
        layer, (start, kind, end) = moves.pop()
        for outer, place in outside[layer]:
            first, last = place(start, end)
            x = (first, kind, last)
            if x not in found[outer]:
                found[outer].add(x)
                moves.append((outer, x))
    return sorted((*x, x in plain) for x in found[top])


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``secrets``: kind, start, end (in characters, end exclusive) and ``plain``.

    They are sorted by start, then by kind as listed in `KINDS`. ``plain``
    tells a secret that stands in the text from one found under an encoding.
    A null text has none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))
        for batch in batches:
            others = [c for c in batch.schema.names if c != text]
            found = [[{"kind": KINDS[k], "start": s, "end": e, "plain": p} for s, k, e, p in find(t.as_py() or "")] for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(found, kind)], [*others, "secrets"])

    empty = F.lit(None).cast("array<struct<kind:string,start:long,end:long,plain:boolean>>")
    return docs.mapInArrow(run, docs.drop(text).withColumn("secrets", empty).schema)
