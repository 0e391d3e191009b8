"""Secret spans against a plain reading.  All credentials here are made up."""

import math
import random
import time
from collections import Counter

from tidewater.llm import secrets as S
from tidewater.llm.spans import replaced

KEY = "AKIA" + "QWERTZUIOP12"
RANDOM = "q7Rz0LmX2vKp9TbY4wNc8HsJ"


def kinds(text):
    return [(k, text[a:b]) for k, a, b in S.scan(text)]


def test_known_forms():
    assert kinds(f'my API_KEY = "abcdefgh" and {KEY} or {"0a" * 16}') == [
        ("assign", 'API_KEY = "abcdefgh'), ("access", KEY), ("hex", "0a" * 16)]
    assert kinds("password: short, AKIA123, 0a0a, paſsword=abcdefghi") == []
    # A match that fails its length still uses up its text.
    assert kinds("token=secret=abcdefghij") == [("assign", "token=secret=abcdefghij")]
    assert kinds("token=secret:abcdefghij") == []


def test_random_strings_are_found_and_plain_ones_left():
    assert ("entropy", RANDOM) in kinds(f"use {RANDOM} here")
    for harmless in ("123e4567-e89b-12d3-a456-426614174000", "thonandblewhlythonandblewhly", "2024-01-02-2024-01-02-11",
                     "src/main/java/app/Test2/version3", "aaaaaaaaaaaaaaaaaaaaaaaa1", "12345678901234567890123"):
        assert kinds(f"see {harmless} now") == [], harmless


def test_keys_joined_to_an_id_are_found_with_it():
    key = "q7Rz0LmX2vKp9TbY4wNc8HsJ3dGf6AeU"
    for join in "-/_=":
        assert kinds(f"see 507f1f77bcf86cd799439011{join}{key} now") == [("entropy", f"507f1f77bcf86cd799439011{join}{key}")]


def test_random_keys_of_every_alphabet_are_found():
    rng = random.Random(2)
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for alphabet in ("0123456789abcdef", lower + "0123456789", upper + "0123456789", upper + "234567"):
        for length in (20, 24):
            keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
            assert sum(bool(kinds(f"use {key} here")) for key in keys) > 950, (alphabet, length)
    assert kinds("see internationalconferenceonlanguages2024 and api/internationalconferences/v2x") == []


def test_windows_equal_recomputed_entropy():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice("abcdefghijklmnop"[: rng.randint(1, 16)]) for _ in range(rng.randint(0, 60)))
        covered = set()
        for i in range(len(text) - S.WINDOW + 1):
            n = Counter(text[i:i + S.WINDOW]).values()
            if -sum(c / S.WINDOW * math.log2(c / S.WINDOW) for c in n) >= 3.0 - 1e-9:
                covered |= set(range(i, i + S.WINDOW))
        got = {k for a, b in S.random_stretches(text, 3.0 - 1e-9) for k in range(a, b)}
        assert got == covered


def test_overlaps_are_replaced_once():
    assert replaced("abcdefgh", [("x", 0, 3), ("y", 2, 4), ("z", 6, 8)], "#") == "#ef#"
    assert replaced("abcdefgh", [("x", 1, 3), ("y", 3, 4)], "#") == "a#efgh"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, f"é {KEY}", None), (3, f"é {KEY}", None)],
                                 "doc_id long, text string, secrets string")
    got = sorted((r.doc_id, [tuple(s) for s in r.secrets.spans]) for r in S.find_secrets(docs).collect())
    assert got == [(1, []), (2, []), (3, [("access", 2, 18)]), (3, [("access", 2, 18)])]
    clean = S.redact_secrets(docs)
    assert clean.columns == docs.columns
    assert sorted(map(str, (r.text for r in clean.collect()))) == ["", "None", "é [secret]", "é [secret]"]
    assert S.redact_secrets(docs.limit(0)).count() == 0


def test_time_grows_with_the_text_only():
    """Lists of made-up checksums."""
    rng = random.Random(4)
    line = lambda: f"{rng.getrandbits(128):032x}  {'-'.join(rng.choices('abcdef0123', k=24))}/{rng.getrandbits(90):x}\n"
    def seconds(n):
        text = "".join(line() for _ in range(n))
        began = time.perf_counter()
        S.scan(text)
        return time.perf_counter() - began
    assert seconds(24_000) < 8 * seconds(6_000)
