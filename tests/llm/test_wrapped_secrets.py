"""Secrets in base64 that is wrapped into lines, and far into compressed text."""

from __future__ import annotations

import base64
import gzip
import random

import pytest

from filmlens.llm.secrets import find_secrets

# The credential and the text around it are made up for the test.
SECRET = 'password = "hunter22x"'
NOISE = "".join(random.Random(4).choices("ghijklmnop ", k=400))


@pytest.mark.parametrize("before", range(40, 60, 3))
def test_secrets_across_line_breaks(before):
    hidden = base64.encodebytes(f"{NOISE[:before]}{SECRET} {NOISE}".encode()).decode()
    (kind, start, end, deep), = find_secrets(f"see\n{hidden}\nthe end")
    first, last = before * 4 // 3, ((before + len(SECRET) - 1) * 4 + 2) // 3 - 1
    assert (kind, deep) == ("assign", True)
    assert (start, end) == (4 + first + first // 76, 4 + last + last // 76 + 1)


@pytest.mark.parametrize("after", ["", "\nwords follow", "\n-----END"])
def test_secrets_in_wrapped_compressed_text(after):
    hidden = base64.encodebytes(gzip.compress(f"{NOISE}{SECRET}".encode(), mtime=0)).decode().strip()
    assert find_secrets(hidden + after) == [("assign", 0, len(hidden), True)]


def test_secrets_at_the_end_of_long_compressed_text():
    hidden = base64.b64encode(gzip.compress(f"a{'é word ' * 4_500_000}{SECRET}".encode())).decode()
    assert find_secrets(hidden) == [("assign", 0, len(hidden), True)]


@pytest.mark.parametrize("data", [
    f"\x1b[1m{SECRET}\x1b[0m".encode(), f"{SECRET}\0".encode(), f"caf\xe9 {SECRET}".encode("latin-1"), SECRET.encode("utf-16"), f"x{SECRET}".encode("utf-16-be"),
    gzip.compress(f"\x07 caf\xe9 {SECRET}".encode("latin-1")), gzip.compress(b"first member") + gzip.compress(SECRET.encode()),
    gzip.compress(base64.b64encode(f"{SECRET}\x1f".encode())), gzip.compress(f"{SECRET} {NOISE}".encode())[:-12], gzip.compress(SECRET.encode("utf-16"))])
def test_secrets_in_layers_that_are_not_clean_text(data):
    hidden = base64.b64encode(data).decode()
    (kind, start, end, deep), = find_secrets(f"see {hidden} there")
    assert (kind, deep) == ("assign", True) and 4 <= start < end <= 4 + len(hidden)


def test_encoded_data_without_secrets():
    noise = base64.b64encode(random.Random(8).randbytes(60_000)).decode()
    assert find_secrets(f"{noise} thequickbrownfoxjumpsoverthelazydog {NOISE}") == []
