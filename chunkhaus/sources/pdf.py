"""Text and page count of PDF files, one file at a time inside a batch UDF.

``pypdf`` is used when it is installed. Otherwise a small reader handles what
text-bearing PDFs usually hold: uncompressed or Flate-compressed content streams
with literal or hex strings shown by ``Tj``, ``TJ``, ``'`` and ``"``. Anything
it cannot read is reported as an error for that file alone. A file fails when
extraction exceeds the time limit (checked within pages too) or the text limit.
"""

from __future__ import annotations

import importlib.util
import re
import time
import zlib

MAX_SECONDS = 30.0
MAX_TEXT_BYTES = 10 * 1024 * 1024
# A longer page could not be read within the time limit; the bound keeps it out of memory.
MAX_STREAM_BYTES = 256 * 1024 * 1024
# How much of a page is read between two looks at the clock.
_CHECK_BYTES = 65536

_OBJ = re.compile(rb"(\d+)\s+(\d+)\s+obj\b(.*?)\bendobj", re.S)
_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\n?endstream", re.S)
_REF = re.compile(rb"(\d+)\s+(\d+)\s+R\b")
_KIDS = re.compile(rb"/Kids\s*\[(.*?)\]", re.S)
_CONTENTS = re.compile(rb"/Contents\s*(\[(.*?)\]|(\d+\s+\d+\s+R))", re.S)
_PAGE_TYPE = re.compile(rb"/Type\s*/Page(?![a-zA-Z])")
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}


class PdfError(Exception):
    pass


def _check_time(deadline: float) -> None:
    if time.monotonic() > deadline:
        raise PdfError("extraction took longer than the time limit")


def _literal(data: bytes, i: int, deadline: float) -> tuple[bytes, int]:
    """Read a literal string starting after '(' at ``i``; return (bytes, next index)."""
    out = bytearray()
    depth = 1
    n = len(data)
    check_at = i + _CHECK_BYTES
    while i < n:
        if i >= check_at:
            _check_time(deadline)
            check_at = i + _CHECK_BYTES
        c = data[i : i + 1]
        if c == b"\\":
            nxt = data[i + 1 : i + 2]
            if nxt in _ESCAPES:
                out += _ESCAPES[nxt]
                i += 2
            elif nxt.isdigit():
                j = i + 1
                while j < min(i + 4, n) and data[j : j + 1].isdigit():
                    j += 1
                out.append(int(data[i + 1 : j], 8) & 0xFF)
                i = j
            elif nxt in (b"\r", b"\n"):
                i += 2
            else:
                out += nxt
                i += 2
            continue
        if c == b"(":
            depth += 1
        elif c == b")":
            depth -= 1
            if depth == 0:
                return bytes(out), i + 1
        out += c
        i += 1
    raise PdfError("unterminated string")


def _shown_strings(stream: bytes, deadline: float) -> list[str]:
    """Strings shown by text operators in one content stream, in order."""
    shown: list[str] = []
    pending: list[bytes] = []
    i, n = 0, len(stream)
    check_at = 0
    while i < n:
        if i >= check_at:
            _check_time(deadline)
            check_at = i + _CHECK_BYTES
        c = stream[i : i + 1]
        if c == b"(":
            s, i = _literal(stream, i + 1, deadline)
            pending.append(s)
        elif c == b"<" and stream[i + 1 : i + 2] != b"<":
            j = stream.find(b">", i)
            if j < 0:
                raise PdfError("unterminated hex string")
            hexdigits = re.sub(rb"\s", b"", stream[i + 1 : j])
            if len(hexdigits) % 2:
                hexdigits += b"0"
            pending.append(bytes.fromhex(hexdigits.decode("ascii")))
            i = j + 1
        elif c.isalpha() or c in (b"'", b'"'):
            j = i
            while j < n and (stream[j : j + 1].isalpha() or stream[j : j + 1] in (b"'", b'"', b"*")):
                j += 1
            op = stream[i:j]
            if op in (b"Tj", b"TJ", b"'", b'"'):
                if pending:
                    shown.append(b"".join(pending).decode("cp1252", errors="replace"))
            pending = []
            i = j
        else:
            i += 1
    return shown


def _decode_stream(header: bytes, raw: bytes) -> bytes:
    if b"/FlateDecode" in header:
        unpacked = zlib.decompressobj().decompress(raw, MAX_STREAM_BYTES)
        if len(unpacked) == MAX_STREAM_BYTES:
            raise PdfError("a content stream exceeds the size limit")
        return unpacked
    if b"/Filter" in header:
        raise PdfError("unsupported stream filter")
    return raw


def _read_builtin(data: bytes, deadline: float) -> tuple[str, int]:
    if not data.startswith(b"%PDF-"):
        raise PdfError("not a PDF: missing header")
    if b"%%EOF" not in data[-1024:]:
        raise PdfError("truncated PDF: no end-of-file marker")
    objects = {int(m.group(1)): m.group(3) for m in _OBJ.finditer(data)}
    if not objects:
        raise PdfError("no PDF objects found")
    pages = [num for num, body in objects.items() if _PAGE_TYPE.search(body.split(b"stream", 1)[0])]
    if not pages:
        raise PdfError("no pages found")
    order = _page_order(objects) or sorted(pages)
    texts: list[str] = []
    size = 0
    for num in order:
        _check_time(deadline)
        body = objects.get(num, b"")
        m = _CONTENTS.search(body)
        refs = [] if m is None else [int(r.group(1)) for r in _REF.finditer(m.group(0))]
        page_text = []
        for ref in refs:
            obj = objects.get(ref)
            if obj is None:
                raise PdfError(f"missing content object {ref}")
            sm = _STREAM.search(obj)
            if sm is None:
                raise PdfError(f"object {ref} has no stream")
            header = obj[: sm.start()]
            page_text.extend(_shown_strings(_decode_stream(header, sm.group(1)), deadline))
        text = "\n".join(page_text)
        size += len(text.encode("utf-8"))
        if size > MAX_TEXT_BYTES:
            raise PdfError("extracted text exceeds the size limit")
        texts.append(text)
    return "\n\n".join(texts), len(order)


def _page_order(objects: dict[int, bytes]) -> list[int]:
    """Pages in document order, following /Kids from the page-tree roots."""
    kids_of = {}
    for num, body in objects.items():
        m = _KIDS.search(body)
        if m:
            kids_of[num] = [int(r.group(1)) for r in _REF.finditer(m.group(1))]
    children = {k for ks in kids_of.values() for k in ks}
    roots = [n for n in kids_of if n not in children]
    order: list[int] = []
    seen: set[int] = set()

    def walk(n: int) -> None:
        if n in seen:
            return
        seen.add(n)
        if n in kids_of:
            for k in kids_of[n]:
                walk(k)
        elif _PAGE_TYPE.search(objects.get(n, b"").split(b"stream", 1)[0]):
            order.append(n)

    for r in sorted(roots):
        walk(r)
    return order


def _read_pypdf(data: bytes, deadline: float) -> tuple[str, int]:
    import io

    import pypdf

    reader = pypdf.PdfReader(io.BytesIO(data))
    texts = []
    size = 0
    for page in reader.pages:
        _check_time(deadline)
        t = page.extract_text() or ""
        size += len(t.encode("utf-8"))
        if size > MAX_TEXT_BYTES:
            raise PdfError("extracted text exceeds the size limit")
        texts.append(t)
    return "\n\n".join(texts), len(reader.pages)


def read_pdf(data: bytes | None, max_seconds: float = MAX_SECONDS) -> tuple[str | None, int | None, str | None]:
    """(text, pages, error) of one PDF; exactly one of text and error is NULL."""
    if data is None:
        return None, None, "no content"
    deadline = time.monotonic() + max_seconds
    try:
        if importlib.util.find_spec("pypdf") is None:
            text, pages = _read_builtin(bytes(data), deadline)
        else:
            text, pages = _read_pypdf(bytes(data), deadline)
    except Exception as exc:
        return None, None, f"unreadable PDF: {exc}"
    return text, pages, None
