"""Limits on reading one PDF; the files are made up."""

import time
import zlib

from chunkhaus.sources import pdf


def one_page(content):
    return (
        b"%PDF-1.4\n1 0 obj\n<< /Type /Pages /Kids [2 0 R] /Count 1 >>\nendobj\n"
        b"2 0 obj\n<< /Type /Page /Parent 1 0 R /Contents 3 0 R >>\nendobj\n"
        b"3 0 obj\n<< /Filter /FlateDecode >>\nstream\n" + zlib.compress(content) + b"\nendstream\nendobj\n%%EOF\n"
    )


def test_the_time_limit_holds_inside_a_page():
    for content in (b"BT (Netz) Tj " * 2_000_000, b"(" + b"x" * 20_000_000 + b") Tj"):
        started = time.monotonic()
        text, pages, error = pdf.read_pdf(one_page(content), max_seconds=0.5)
        assert text is None and "time limit" in error
        assert time.monotonic() - started < 4


def test_a_page_that_unpacks_too_far_is_an_error(monkeypatch):
    monkeypatch.setattr(pdf, "MAX_STREAM_BYTES", 1000)
    assert pdf.read_pdf(one_page(b"BT (Netz) Tj"))[0] == "Netz"
    assert "size limit" in pdf.read_pdf(one_page(b"BT (Netz) Tj " * 100))[2]
