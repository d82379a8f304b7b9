"""Pseudonyms for personal data in the format of the original.

Each value found is checked (card numbers by their check digit, addresses by their ranges, dates
by the calendar) and then moved to another valid value by a keyed permutation of all values of its
format, a balanced Feistel network.  The same value gets the same pseudonym in every document,
so records stay linked, and different values never meet.
"""

from __future__ import annotations

import re
from calendar import month_name, monthrange
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import shake_256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
DATE_FIRST, DATE_LAST = date(1900, 1, 1), date(2099, 12, 31)
CACHED_VALUES = 100_000
# No phone number has more, its country code included.
PHONE_DIGITS = 15
# Longer names and secrets are permuted in parts, so that the numbers stay small.
PART_CHARS = 48

MONTHS = month_name[1:]

PATTERN = re.compile(r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<secret>(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9]) | (?i:(?<=password=))[^\s"']+ | (?<=")[0-9a-fA-F]{40}(?="))
  | (?P<date>(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])
      | (?<![\d./-])\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}(?![\d/-]|\.\d)
      | (?<![\d.])\d{1,2}[ ](?i:MONTH)[ ]\d{4}(?!\d) | (?<![A-Za-z])(?i:MONTH)[ ]\d{1,2},[ ]\d{4}(?!\d))
  | (?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))
  | (?P<phone>\+\d{1,3}[ ]?\(\d{3}\)[ ]?\d{3}[ -]\d{4}(?!\d) | (?<![\d+])\(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?!\d) | \+\d{8,15}(?!\d)
      | \+1[ .-]\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d) | \+\d{1,3}(?:[ .-]\d{1,8}){2,5}(?!\d)
      | (?<![\d+.-])(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.|[ ]\d{3}[ ])\d{4}(?![\d-]|\.\d))
  | (?P<card>(?<![\d.])(?<!(?<!\d)-)\d(?:[ -]?\d){12,18})
""".replace("MONTH", "|".join(f"{m}|{m[:3]}" for m in MONTHS)), re.VERBOSE)
GROUP = re.compile(r"\d+")
# Digit groups as far as a card and one more group can reach.
DIGIT_GROUPS = re.compile(r"\d+(?:[ -]\d+){0,19}")
BESIDE = re.compile(r"\d[ -]$")
# What a text must hold for the pattern to match anywhere in it.
HINT = re.compile(r"\d|@|AKIA|(?i:password=)")


def permute(value: int, size: int, key: bytes, purpose: str) -> int:
    """Move ``value`` (from 0 to ``size`` - 1) by a keyed permutation of that range.

    The network permutes the next power of four; results beyond the range go round again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            digest = shake_256(key + f"|{purpose}|{size}|{turn}|{right}".encode()).digest(half // 8 + 1)
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_digits(digits: str, key: bytes, purpose: str) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, purpose)).zfill(len(digits)) if digits else ""


def check_digit(payload: str) -> str:
    """The last digit that makes a card number valid."""
    total = 0
    for i, c in enumerate(reversed(payload)):
        d = int(c) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return str(-total % 10)


def is_card(digits: str) -> bool:
    return check_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1


def _into(digits: str, layout: str) -> str:
    """Put digits, in order, where ``layout`` has some."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in layout)


def _permute_text(text: str, key: bytes, purpose: str) -> str:
    """Permute the ASCII letters and digits of a text, each within its own kind."""
    return "".join(_permute_part(text[i:i + PART_CHARS], key, f"{purpose}|{i}") for i in range(0, len(text), PART_CHARS))


def _permute_part(text: str, key: bytes, purpose: str) -> str:
    kinds = [next((k for k in (DIGITS, LETTERS, LETTERS.upper()) if c in k), "") for c in text]
    size, value = 1, 0
    for c, kind in zip(text, kinds, strict=True):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    if size == 1:
        return text
    layout = "".join("0" if k == DIGITS else "a" if k else c for c, k in zip(text, kinds, strict=True))
    value, out = permute(value, size, key, f"{purpose}|{layout}"), []
    for c, kind in zip(reversed(text), reversed(kinds), strict=True):
        if kind:
            value, at = divmod(value, len(kind))
            c = kind[at]
        out.append(c)
    return "".join(reversed(out))


def _move_date(found: str, key: bytes) -> str | None:
    """Another date written as ``found`` is; the same day moves to the same day in every form.

    Numbers count as day and month, or as month and day where only that is a date.
    """
    fields = re.findall(r"\d+|[A-Za-z]+", found)
    if len(fields[0]) == 4:
        order = "ymd"
    elif fields[0].isalpha():
        order = "mdy"
    else:
        order = "dmy" if fields[1].isalpha() or int(fields[1]) <= 12 else "mdy"
    names = [f for f in fields if f.isalpha()]
    value = {k: [m[:3].lower() for m in MONTHS].index(f[:3].lower()) + 1 if f.isalpha() else int(f) for k, f in zip(order, fields, strict=True)}
    if not (DATE_FIRST.year <= value["y"] <= DATE_LAST.year and 1 <= value["m"] <= 12 and 1 <= value["d"] <= monthrange(value["y"], value["m"])[1]):
        return None
    moved = date(value["y"], value["m"], value["d"])
    while True:
        moved = DATE_FIRST + timedelta(permute((moved - DATE_FIRST).days, (DATE_LAST - DATE_FIRST).days + 1, key, "date"))
        # A month before a day can only be read as such if the day is above 12.
        if names or order != "mdy" or moved.day > 12:
            break
    padded = all(len(f) > 1 for f in fields) and not (names and fields[order.index("d")][0] != "0")
    month = MONTHS[moved.month - 1] if names and len(names[0]) > 3 else MONTHS[moved.month - 1][:3]
    new = {"y": str(moved.year), "d": f"{moved.day:02}" if padded else str(moved.day),
           "m": month if names else f"{moved.month:02}" if padded else str(moved.month)}
    rest = iter(order)
    return re.sub(r"\d+|[A-Za-z]+", lambda m: new[next(rest)], found)


def pseudonym(kind: str, found: str, key: bytes) -> str | None:
    """Another valid value in the format of ``found``; None if ``found`` isn't valid itself."""
    if kind in ("email", "secret"):
        # An email's domain and an access key's fixed start stay: they name a provider, not a person.
        start = "AKIA" if kind == "secret" and found.startswith("AKIA") else ""
        name, at, domain = found.partition("@") if kind == "email" else (found[len(start):], "", "")
        return start + _permute_text(name, key, f"{kind}|{domain.lower()}") + at + domain
    if kind == "date":
        return _move_date(found, key)
    if kind == "address":
        parts = [int(p) for p in found.split(".")]
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in found.split(".")):
            return None
        value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind)
        return ".".join(map(str, value.to_bytes(4, "big")))
    digits = "".join(c for c in found if c.isdigit())
    if kind == "card":
        if not is_card(digits):
            return None
        payload = permute_digits(digits[:-1], key, kind)
        return _into(payload + check_digit(payload), found)
    if len(digits) < 8:
        return None
    # A phone number keeps its country code.
    code = re.match(r"\+\d{1,3}(?=[ (.-])", found)
    own = len(code[0]) - 1 if code else 0
    return _into(digits[:own] + permute_digits(digits[own:], key, f"{kind}|{digits[:own]}"), found)


def find_card(text: str, start: int) -> int:
    """Where the longest valid card number that starts at ``start`` ends; ``start`` if there is none.

    Other numbers may stand beside a card, so each run of whole digit groups is tried.  Groups of
    one or two digits count only where nothing else stands beside them: lists of small numbers
    aren't cards.
    """
    run = DIGIT_GROUPS.match(text, start)[0]
    alone = not BESIDE.search(text, max(0, start - 2), start)
    ends = [m.end() for m in re.finditer(r"\d+", run)]
    for end in reversed(ends):
        groups = re.findall(r"\d+", run[:end])
        digits = "".join(groups)
        if 13 <= len(digits) <= 19 and (alone and end == len(run) or min(map(len, groups)) > 2) and is_card(digits):
            return start + end
    return start


def replace_values(text: str, put: Callable[[str, str], str | None]) -> tuple[str, int]:
    """``text`` with what ``put`` gives for each value found, and how many it gave; None leaves a value."""
    out, done, at, changed = [], 0, 0, 0
    while m := PATTERN.search(text, at):
        start, at = m.span()
        if m.lastgroup == "card":
            at = find_card(text, start)
            if at == start:
                # What follows the first group may still be a card, or a value of another kind.
                at = GROUP.match(text, start).end()
                continue
        while m.lastgroup == "phone" and sum(map(str.isdigit, text[start:at])) > PHONE_DIGITS:
            # The last group belongs to another number.
            at = start + max(map(text[start:at].rfind, " .-"))
        new = put(m.lastgroup, text[start:at])
        if new is not None:
            out += text[done:start], new
            done, changed = at, changed + 1
    return "".join(out) + text[done:], changed


def _replacer(key: bytes):
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[tuple[str, str], str | None] = {}

        def put(*value: str) -> str | None:
            if value not in known:
                if len(known) >= CACHED_VALUES:
                    known.clear()
                known[value] = pseudonym(*value, key)
            return known[value]

        for texts in batches:
            done = [replace_values(text, put) if text and HINT.search(text) else (text, 0) for text in texts.to_pylist()]
            out, counts = [text for text, _ in done], [count for _, count in done]
            yield pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int64())], ["text", "n_replaced"])

    return replace


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data and credentials in ``text`` and count them in ``n_replaced``.

    Covers email addresses, phone numbers, payment cards, IPv4 addresses, dates (ISO, day-month-year
    and month-day-year, in numbers or with English month names), access keys, tokens of 40 hexadecimal digits in quotes, and what follows ``password=``.  ``key`` has 1 to 64
    bytes; whoever holds it can undo the permutation.  Values that fail their check stay.  A null
    text stays null with a count of 0, and other columns pass through.
    """
    if not 1 <= len(key) <= 64:
        raise ValueError("the key must have 1 to 64 bytes")
    result = F.arrow_udf(_replacer(key), "text string, n_replaced long")
    return docs.withColumn("__new", result(F.col("text"))).withColumns(
        {"text": F.col("__new.text"), "n_replaced": F.col("__new.n_replaced")}).drop("__new")
