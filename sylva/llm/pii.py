"""Personal data, also where it is disguised.

Plain email addresses, IP addresses, card and phone numbers are found by
pattern.  For disguised ones the text passes through three transducers:
look-alike characters become ASCII, spelled digits become digits, and forms
such as "name (at) mail dot com" become addresses.  Each keeps, for every character it
writes, the source characters it came from, so what the patterns find in the
result is reported as a span of the original text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.batches import append_columns, read_documents
from sylva.llm.domain_endings import DOMAIN_ENDINGS

KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match from within a run of digits would also be one from its start, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = re.compile(r"[0-9]")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    """Card checksum: every second digit from the right is doubled, the digit sum must end in 0."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, tried only where an at sign follows."""
    end, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and text[begin - 1] in _LOCAL:
            begin -= 1
        found = _EMAIL.match(text, begin) if begin < at else None
        if found:
            end = found.end()
            yield begin, end
        at = text.find("@", max(at + 1, end))


def find_plain(text: str) -> list[Span]:
    """Personal data that is written plainly, by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(map(_is_octet, m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return sorted(found)


# Letters of other scripts that look like the ASCII letters below them.
_LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJSaopvikABEZHIKMNOPTYX")
# Full-width forms of the printable ASCII characters, other scripts' digits, other dots, dashes and at signs.
_LOOK_ALIKES |= {0xFEE0 + c: c for c in range(0x21, 0x7F)}
_LOOK_ALIKES |= {zero + d: 48 + d for zero in (0x0660, 0x06F0, 0x0966) for d in range(10)}
_LOOK_ALIKES |= str.maketrans({"。": ".", "․": ".", "‐": "-", "‑": "-", "–": "-",
                               "﹫": "@", "\u00a0": " ", "\u2009": " ", "\u202f": " "})
# Zero-width characters and the soft hyphen.
_INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff\u00ad"

# Digits zero to nine: English, German, French, Spanish.
_SPELLED = (("zero", "oh", "null", "zéro", "cero"), ("one", "eins", "un", "uno"), ("two", "zwei", "deux", "dos"),
            ("three", "drei", "trois", "tres"), ("four", "vier", "quatre", "cuatro"),
            ("five", "fünf", "cinq", "cinco"), ("six", "sechs", "seis"), ("seven", "sieben", "sept", "siete"),
            ("eight", "acht", "huit", "ocho"), ("nine", "neun", "neuf", "nueve"))
_DIGIT_OF = {word: str(d) for d, words in enumerate(_SPELLED) for word in words} | {"plus": "+"}
_NUMBER = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + ")"
_AT, _DOT = "(?:at|arroba|arobase|ät)", "(?:dot|punkt|point|punto)"
_SPELLED_DOT = rf"(?:\s*[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*|\s+{_DOT}\s+)"
# At least four spelled digits in a row, also across dots; digits may stand between them.  Or four
# numbers with spelled dots, of which the first is in digits.
_SPELLED_RUN = re.compile(
    rf"\b{_NUMBER}(?:(?:[ ,-]{{1,2}}|\.|{_SPELLED_DOT})(?:{_NUMBER}|[0-9]+)\b){{3,}}|"
    rf"\b[0-9]{{1,3}}(?:{_SPELLED_DOT}(?:[0-9]{{1,3}}|{_NUMBER}(?:[ ,-]{{1,2}}{_NUMBER}){{0,2}})\b){{3}}", re.I)
_RUN_PART = re.compile(rf"{_SPELLED_DOT}|{_NUMBER}|[0-9]+|[ ,-]+", re.I)

_DISGUISED_AT = re.compile(rf"\s*[\[({{<]\s*(?:{_AT}|@)\s*[\])}}>]\s*|"
                           rf"(?<=\w)\s+{_AT}\s+(?=[\w-]+\s*[\[({{<]?\s*\b{_DOT}\b)", re.I)
_DISGUISED_DOT = re.compile(rf"\s*[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*|(?<=\w)\s+{_DOT}\s+(?=\w)", re.I)
# Without brackets, "at" and "dot" may be words of a sentence, as in "look at the dot on it".
_BARE_WORD = re.compile(rf"\w\s+(?:{_AT}|{_DOT})\s+\w", re.I)
_PHRASE = re.compile(r"@(?:the|an?|this|that|each|every|my|your|his|her|its|our|their)"
                     r"\.(?:am|as|at|be|by|do|in|is|it|me|my|no|so|to|us)\Z", re.I)
_ENDING = re.compile(r"\.(?:[a-z]{2,}|xn--[a-z0-9-]+)\Z", re.I)

_ODD_CHARACTER = re.compile("[" + re.escape("".join(map(chr, _LOOK_ALIKES)) + _INVISIBLE) + "]")
_DISGUISE = re.compile(rf"[\[({{<]\s*(?:{_AT}|{_DOT}|[@.])\s*[\])}}>]|\s{_DOT}\s", re.I)


@dataclass
class AlignedText:
    """A rewritten text; character ``i`` stands for source characters ``[first[i], last[i])``."""

    text: str
    first: np.ndarray
    last: np.ndarray
    changed: np.ndarray

    @classmethod
    def of(cls, text: str) -> AlignedText:
        place = np.arange(len(text))
        return cls(text, place, place + 1, np.zeros(len(text), bool))

    def rewrite(self, pattern: re.Pattern, write: Callable[[re.Match], str]) -> AlignedText:
        """Replace every match; the new characters stand for all that the match stood for."""
        parts, first, last, changed, at = [], [], [], [], 0
        for m in pattern.finditer(self.text):
            new = write(m)
            parts += [self.text[at:m.start()], new]
            first += [self.first[at:m.start()], np.full(len(new), self.first[m.start()])]
            last += [self.last[at:m.start()], np.full(len(new), self.last[m.end() - 1])]
            changed += [self.changed[at:m.start()], np.ones(len(new), bool)]
            at = m.end()
        if not at:
            return self
        return AlignedText("".join(parts) + self.text[at:], np.concatenate([*first, self.first[at:]]),
                           np.concatenate([*last, self.last[at:]]), np.concatenate([*changed, self.changed[at:]]))


def deobfuscate(text: str) -> AlignedText:
    """Undo look-alike characters, then spelled digits, then disguised at signs and dots."""
    plain = AlignedText.of(text)
    plain = plain.rewrite(_ODD_CHARACTER, lambda m: "" if m[0] in _INVISIBLE else m[0].translate(_LOOK_ALIKES))
    # Part by part, so that a number found in a run starts and ends where its own words do.
    runs = [range(*m.span()) for m in _SPELLED_RUN.finditer(plain.text)]
    if runs:
        inside = np.zeros(len(plain.text) + 1, bool)
        for run in runs:
            inside[run.start:run.stop] = True
        plain = plain.rewrite(_RUN_PART, lambda m: m[0] if not inside[m.start()] or m[0].isdigit()
                              else _DIGIT_OF.get(m[0].lower(), "" if not m[0].strip(" ,-") else "."))
    plain = plain.rewrite(_DISGUISED_AT, lambda m: "@")
    return plain.rewrite(_DISGUISED_DOT, lambda m: ".")


def _is_address(address: str, source: str) -> bool:
    """Whether an address found in ``source`` is one: bare words must end in a real top-level domain."""
    if _BARE_WORD.search(source):
        return address.rpartition(".")[2].lower() in DOMAIN_ENDINGS and not _PHRASE.search(address)
    return bool(_ENDING.search(address))


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that shows only after deobfuscation and is not inside a plain find."""
    if not (_ODD_CHARACTER.search(text) or _DISGUISE.search(text) or _SPELLED_RUN.search(text)):
        return []
    clear = deobfuscate(text)
    found = []
    for start, kind, end in find_plain(clear.text):
        begin, stop = int(clear.first[start]), int(clear.last[end - 1])
        if not clear.changed[start:end].any() or kind == 0 and not _is_address(clear.text[start:end], text[begin:stop]):
            continue
        if not any(a <= begin and stop <= b for a, _, b in plain):
            found.append((begin, kind, stop))
    return found


def _find():
    def find(texts: list[bytes]):
        out: list[list] = [[], [], [], []]
        for text in (t.decode("utf-8", "replace") for t in texts):
            plain = find_plain(text)
            hidden = set(find_disguised(text, plain))
            every = sorted({*plain, *hidden})
            for column, values in zip(out, ([KINDS[k] for _, k, _ in every], [a for a, _, _ in every],
                                            [b for _, _, b in every], [int(s in hidden) for s in every]), strict=True):
                column.append(values)
        return out
    return find


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the personal data in each text, by start and then kind.

    New columns, one element per find: ``pii_kinds``, ``pii_starts`` and
    ``pii_ends`` (characters, end exclusive) and ``pii_disguised`` (1 where it
    was found only after deobfuscation).  A missing or empty text has empty
    lists.  Nothing is shuffled.
    """
    return append_columns(docs, text_column, [
        ("pii_kinds", "array<string>"), ("pii_starts", "array<int>"), ("pii_ends", "array<int>"),
        ("pii_disguised", "array<int>")], _find)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: counts of plain finds, and the spans of all finds."""
    found = find_personal_data(read_documents(spark, source_dir).select("doc_id", "text"))
    spans = F.arrays_zip("pii_kinds", "pii_starts", "pii_ends", "pii_disguised")
    plain = F.filter(spans, lambda s: s["pii_disguised"] == 0)

    def listed(some):
        return F.array_join(F.transform(some, lambda s: F.concat_ws(
            ":", s["pii_kinds"], s["pii_starts"].cast("string"), s["pii_ends"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter(plain, lambda s: s["pii_kinds"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))
