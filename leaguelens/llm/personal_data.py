"""Personal data in texts, found from anchors.

An Aho-Corasick automaton reads each text once and reports at-signs, plus signs, digits, address
schemes and words that introduce credentials. At every anchor a small parser expands to the left
and right and validates what it finds:

======== =======================================================================
kind     span
======== =======================================================================
email    mailbox and a domain of two labels or more
ip       four dotted numbers of at most 255
card     13 to 19 digits, single blanks or hyphens between them, valid check digit
phone    plus sign and 9 to 15 digits with usual separators
login    user and password inside a web address
secret   value given to a password, token or key, or a cloud access key
======== =======================================================================

Spans of one kind do not overlap. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from leaguelens.llm.batches import ASCII_LOWER, map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret")
#: In any case, as in settings, source code, JSON and prose.
CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "access_key")

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
VALUE = re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9+/_-]{8,})")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Finds anchors in texts with A-Z in lower case."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for text, name in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("akia", "access key")):
        found.add_word(text, (name, len(text)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _ip_spans(text: str, start: int, end: int) -> list[Span]:
    """Each four numbers of a dotted run, if none is over 255."""
    spans, numbers, at = [], text[start:end].split("."), start
    for i in range(0, len(numbers) - 3, 4):
        four = numbers[i : i + 4]
        size = sum(map(len, four)) + 3
        if all(len(n := x.lstrip("0")) < 3 or len(n) == 3 and n <= "255" for x in four):
            spans.append(("ip", at, at + size))
        at += size + 1
    return spans


def find_spans(text: str) -> list[Span]:
    """Personal data of a text as (kind, start, end) in characters, by kind and start."""
    spans: list[Span] = []
    done = dict.fromkeys((*KINDS, "dotted"), 0)

    def add(kind: str, start: int, end: int) -> None:
        spans.append((kind, start, end))
        done[kind] = end

    lower = text.encode().translate(ASCII_LOWER).decode()  # every character keeps its place
    for last, (anchor, size) in _anchors().iter(lower):
        at = last - size + 1
        if anchor == "digit":
            if at >= done["dotted"]:
                done["dotted"] = DOTTED.match(text, at).end()
                spans += _ip_spans(text, at, done["dotted"])
            if at >= done["card"] and (run := DIGIT_RUN.match(text, at)):
                done["card"] = run.end()
                digits = run.group().replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                    spans.append(("card", at, run.end()))
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in MAILBOX:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                add("email", start, domain.end())
        elif anchor == "plus":
            if at >= done["phone"] and (number := PHONE.match(text, at)):
                done["phone"] = number.end()
                if 9 <= sum(c.isdigit() for c in number.group()) <= 15:
                    spans.append(("phone", at, number.end()))
        elif anchor == "scheme":
            if login := LOGIN.match(text, at):
                add("login", *login.span(1))
        elif at >= done["secret"]:
            if anchor == "access key":
                if key := ACCESS_KEY.match(text, at):
                    add("secret", *key.span())
            elif (value := VALUE.match(text, last + 1)) and any(c.isdigit() for c in value.group(1)):
                add("secret", *value.span(1))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def mask_spans(text: str, spans: list[Span]) -> str:
    """Put the kind in brackets in place of each span; overlapping spans become one."""
    pieces, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            pieces += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _report(texts: list[bytes | None]) -> list[list]:
    rows = []
    for text in texts:
        spans = find_spans((text or b"").decode())
        base = [s for s in spans if s[0] in BASE_KINDS]
        counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
        rows.append([*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)])
    return list(zip(*rows, strict=True))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts, a digest and the places of personal data for every document."""
    return map_texts(
        documents,
        _report,
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind; null texts stay null."""

    def masked(texts: list[bytes | None]) -> list[list]:
        whole = [None if t is None else t.decode() for t in texts]
        return [[None if t is None else mask_spans(t, find_spans(t)) for t in whole]]

    others = [c for c in documents.columns if c != "text"]
    return map_texts(documents, masked, "text string", others).select(*documents.columns)
