"""The search for IP addresses equals the plain pattern and stays linear on long runs of digits."""

import random
import re
import time

from sylva.llm import pii


def test_addresses_equal_the_plain_pattern():
    plain, rng = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("12.. a", k=rng.randint(0, 25)))
        assert [m.span() for m in plain.finditer(text)] == [m.span() for m in pii._IP.finditer(text)]


def test_a_million_digits():
    for text in ("7" * 1_000_000, "7." * 500_000):
        began = time.process_time()
        pii.find_disguised(text, pii.find_plain(text))
        assert time.process_time() - began < 10  # seconds; hours when every digit is tried as a start
