"""Personal data replaced by pseudonyms of the same format.

Numbers, addresses and dates are found, validated, and sent through a Feistel permutation keyed by a
secret: a card number becomes another valid card number, a date another date. Equal values get equal
pseudonyms in every document, so records stay linked, and different values never meet.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstat.llm.frames import text_slices
from shopstat.session import ship_package

ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1), 73_049  # dates from 1900 to 2099


class Feistel:
    """Keyed permutations of number ranges and digit strings; ``tweak`` selects one of many."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode()).digest()

    def number(self, value: int, size: int, tweak: str) -> int:
        """A permutation of 0 to ``size`` - 1; values that leave the range go through it again."""
        high = max(2, int(size**0.5) + 1)
        low = -(-size // high)
        while True:
            left, right = divmod(value, low)
            for turn in range(ROUNDS):
                mixed = blake2b(f"{turn}:{size}:{tweak}:{right if turn % 2 == 0 else left}".encode(), key=self.key, digest_size=16).digest()
                if turn % 2 == 0:
                    left = (left + int.from_bytes(mixed)) % high
                else:
                    right = (right + int.from_bytes(mixed)) % low
            value = left * low + right
            if value < size:
                return value

    def symbols(self, text: str, alphabet: str, tweak: str) -> str:
        """Permute the characters of ``text`` that are in ``alphabet`` as one number, keeping letter case and all others."""
        base, places, value = len(alphabet), [], 0
        for i, c in enumerate(text):
            if (digit := alphabet.find(c.lower())) >= 0:
                places.append(i)
                value = value * base + digit
        if not places:
            return text
        value, out, capitals = self.number(value, base ** len(places), tweak), list(text), text.isupper()
        for i in reversed(places):
            value, digit = divmod(value, base)
            out[i] = alphabet[digit].upper() if capitals or text[i].isupper() else alphabet[digit]
        return "".join(out)


DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid (Luhn's sum)."""
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return str(-sum(doubled) % 10)


def _card(match: re.Match, f: Feistel) -> str | None:
    """A card number: valid check digit, an issuer's first digit; both stay valid."""
    text = match.group()
    digits = re.sub(r"\D", "", text)
    if digits[0] not in "3456" or check_digit(digits[:-1]) != digits[-1]:
        return None
    new = digits[0] + f.symbols(digits[1:-1], DIGITS, "card" + digits[0])
    new = iter(new + check_digit(new))
    return "".join(next(new) if c.isdigit() else c for c in text)


def _address(match: re.Match, f: Feistel) -> str | None:
    parts = [int(p) for p in match.group().split(".")]
    if max(parts) > 255 or parts[0] == 0:
        return None
    value = f.number(int.from_bytes(bytes(parts)) - (1 << 24), 255 << 24, "address") + (1 << 24)
    return ".".join(map(str, value.to_bytes(4)))


def _phone(match: re.Match, f: Feistel) -> str | None:
    """A phone number; the country code after the plus sign stays."""
    text = match.group()
    if not 10 <= sum(c.isdigit() for c in text) <= 15:
        return None
    head = re.match(r"\+\d{1,3}", text)
    head = head.group() if head else ""
    return head + f.symbols(text[len(head) :], DIGITS, "phone" + head)


def _date(match: re.Match, f: Feistel) -> str | None:
    text = match.group()
    year_first = text[4] in "-/."
    parts = [int(p) for p in re.split(r"\D", text)]
    try:
        day = datetime.date(*(parts if year_first else reversed(parts)))
    except ValueError:
        return None
    at = (day - FIRST_DAY).days
    if not 0 <= at < DAYS:
        return None
    day = FIRST_DAY + datetime.timedelta(f.number(at, DAYS, "date"))
    sign = text[4] if year_first else text[2]
    return day.strftime(sign.join(("%Y", "%m", "%d") if year_first else ("%d", "%m", "%Y")))


def _social(match: re.Match, f: Feistel) -> str | None:
    """A US social security number; area, group and serial number are never zero, nor the area 666 or over 899."""
    area, group, serial = map(int, match.group().split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(f.number(value, 898 * 99 * 9999, "social"), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _secret(match: re.Match, f: Feistel) -> str | None:
    return match.group(1) + f.symbols(match.group(2), HEX, "secret")


# Patterns are tried in this order; what one has replaced, the next ones leave alone.
NUMBERS: tuple[tuple[str, re.Pattern, Callable[[re.Match, Feistel], str | None]], ...] = (
    ("secret", re.compile(r"""(?i)((?:token|secret|password|api[_-]?key)\W{1,5})(?=[a-f]*\d)([0-9a-f]{16,128})(?![0-9a-z])"""), _secret),
    ("phone", re.compile(r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{2,4}\)|[ .-]?\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?![\w-])"), _phone),
    ("phone", re.compile(r"(?<![\w+(.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])"), _phone),
    ("card", re.compile(r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}(?:[ -]?\d{1,4}){1,2}(?![\w-])|(?<![\w.-])3\d{3}[ -]?\d{6}[ -]?\d{5}(?![\w-])"), _card),
    ("address", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"), _address),
    ("social", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"), _social),
    ("date", re.compile(r"(?<![\w./-])(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2\d{4})(?![\w/-])"), _date),
)
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}")
MAIL_NAME = re.compile(r"[\w.%+-]{1,64}$")
DIGIT = re.compile(r"\d")


def _mails(text: str, f: Feistel) -> Iterator[tuple[int, int, str]]:
    for match in MAIL_HOST.finditer(text):
        name = MAIL_NAME.search(text, max(0, match.start() - 64), match.start())
        if name:
            host, _, top = match.group().rpartition(".")
            mail = name.group() + host
            digits = "".join(c for c in mail if c in DIGITS)
            new = f.symbols(mail, LETTERS, "mail" + digits)
            new = f.symbols(new, DIGITS, "mail" + re.sub(r"\d", "", new.lower()))
            yield name.start(), match.end(), f"{new}.{top}"


def pseudonymize(text: str, f: Feistel) -> tuple[str, int]:
    """The text with its personal data replaced, and how many values that were."""
    found = sorted(_mails(text, f)) if "@" in text else []
    if DIGIT.search(text):
        for _, pattern, replace in NUMBERS:
            own, before = [], 0  # both lists are in the order of the text, so one look at each value is enough
            for match in pattern.finditer(text):
                while before < len(found) and found[before][1] <= match.start():
                    before += 1
                if before == len(found) or match.end() <= found[before][0]:
                    new = replace(match, f)
                    if new is not None:
                        own.append((match.start(), match.end(), new))
            found = sorted(found + own)
    if not found:
        return text, 0
    out, at = [], 0
    for start, end, new in found:
        out += [text[at:start], new]
        at = end
    return "".join(out) + text[at:], len(found)


def pseudonymized_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_pseudonyms``, the values replaced.

    Replaced are e-mail addresses, phone, card and social security numbers, IPv4 addresses, dates,
    and hexadecimal secrets after a word like "token". Numbers that fail their check stay as they are,
    as do null and empty texts, which count 0. All other columns pass through, but for an earlier
    ``n_pseudonyms``; if there is a column ``n_chars``, it follows the changed text.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_pseudonyms")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = Feistel(key)
        for batch, texts in text_slices(batches):
            at = batch.schema.get_field_index("text")
            new = [pseudonymize(t, f) for t in texts.to_pylist()]
            changed = pa.array([t if n else None for t, n in new], batch.column(at).type)
            columns = [changed if i == at else c for i, c in enumerate(batch.columns)]
            if any(n == 0 for _, n in new):
                columns[at] = pc.coalesce(changed, batch.column(at))
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in new], pa.int64())], [*batch.schema.names, "n_pseudonyms"])

    out = docs.mapInArrow(run, docs.withColumn("n_pseudonyms", F.lit(None).cast("long")).schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_pseudonyms") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return out
