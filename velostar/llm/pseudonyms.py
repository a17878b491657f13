"""Replace personal numbers, addresses and dates by pseudonyms of the same format.

Each value is read as a number in the range its format allows and moved within that
range by a keyed permutation.  So a pseudonym is valid wherever the value was,
different values stay different, and equal values, however they are punctuated,
get equal pseudonyms in all documents.  With the key the values can be restored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landed import table_path

ROUNDS = 8

KINDS = ("email", "date", "address", "phone", "number")

VALUES = re.compile(
    r"""
    (?P<email>(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}+)
    | (?<![\w.-])(?P<date>\d{4}-\d\d-\d\d | \d\d?([./])\d\d?\3\d{4})(?![\w-])
    | (?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)
    | (?<!\w)(?P<phone>
        \+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]\d(?=[ .-]))?(?:[ .-]?\d{2,5}){2,5}
        | (?<!\d[.,-])(?!\d(?:[ -]?\d){12})(?:
            (?:1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}
            | 0[1-9](?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}
            | (?=(?:\D{0,2}\d){9})(?:\(0[1-9]\d{0,3}\)[ /-]?|0[1-9]\d{1,3}[ /-])\d{3,8}(?:[ -]\d{2,5}){0,2}
            | 0[1-9][ -]\d{3,4}[ -]?\d{4}
            | 0[1-9]\d{8,9}
        )(?!-\d)
    )(?!\w)
    | (?<!\w)(?P<number>\d(?:[ -]?\d){12,18})(?!\w)
    """,
    re.VERBOSE,
)

#: Country calling codes; all others have three digits.
CALLING_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")

FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 73049
LETTERS = "abcdefghijklmnopqrstuvwxyz"


class Permutation:
    """A keyed Feistel network on the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def _mask(self, kind: str, turn: int, half: int, bits: int) -> int:
        digest = blake2b(f"{kind}:{turn}:{half}".encode(), key=self.key, digest_size=16).digest()
        return int.from_bytes(digest) & ((1 << bits) - 1)

    def _once(self, value: int, bits: int, kind: str, turns: range) -> int:
        left, right = value >> bits, value & ((1 << bits) - 1)
        for turn in turns:
            left, right = right, left ^ self._mask(kind, turn, right, bits)
        return (right << bits) | left  # swapped, so that the turns backwards undo it

    def move(self, value: int, size: int, kind: str, back: bool = False) -> int:
        """The pseudonym of ``value``, or with ``back`` its original; both are below ``size``."""
        bits = ((size - 1).bit_length() + 1) // 2 or 1
        turns = range(ROUNDS)[::-1] if back else range(ROUNDS)
        value = self._once(value, bits, kind, turns)
        while value >= size:  # walk on until the format allows it
            value = self._once(value, bits, kind, turns)
        return value


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), pattern)


def _number(text: str, move: Callable[[int, int, str], int]) -> str:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        # Numbers that fail the check move among themselves: all digits but the last, which keeps its distance.
        body = f"{move(int(digits[:-1]), 10 ** (len(digits) - 1), f'number{len(digits)}'):0{len(digits) - 1}}"
        off = int(digits[-1]) - int(luhn_digit(digits[:-1]))
        return _refill(text, body + str((int(luhn_digit(body)) + off) % 10))
    body = f"{move(int(digits[:-1]), 10 ** (len(digits) - 1), f'card{len(digits)}'):0{len(digits) - 1}}"
    return _refill(text, body + luhn_digit(body))


def _phone(text: str, move: Callable[[int, int, str], int]) -> str:
    """The country code and leading zeros stay.

    Without a country code a number of ten digits is read as North American, one
    that begins with a zero as of a country of its own.
    """
    digits = re.sub(r"\D", "", text)
    if text[0] == "+":
        code = CALLING_CODE.match(digits)[0]
        # A zero in brackets after the country code is only dialled without the code.
        kept = len(code) + bool(re.match(rf"\+{code}[ .-]?\(0\)", text))
    else:
        code = "0" if digits[0] == "0" else "1"
        kept = len(digits) - 10 if code == "1" else 0
    own = digits[kept:].lstrip("0")
    if not own:
        return text
    least = 10 ** (len(own) - 1)
    new = least + move(int(own) - least, 9 * least, f"phone+{code}/{len(digits) - kept}/{len(own)}")
    return _refill(text, digits[: len(digits) - len(own)] + str(new))


def _address(text: str, move: Callable[[int, int, str], int]) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(parts)), 1 << 32, "address").to_bytes(4)))


def _date(text: str, move: Callable[[int, int, str], int]) -> str | None:
    """Day before month, unless only the other order is a date; the pseudonym then is such a date too."""
    parts = [int(p) for p in re.split(r"\D", text)]
    for year, month, day in ((0, 1, 2),) if "-" in text else ((2, 1, 0), (2, 0, 1)):
        try:
            value = date(parts[year], parts[month], parts[day]).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= value < DAYS:
            new = date.fromordinal(FIRST_DAY + (value := move(value, DAYS, "date")))
            while month < day and "-" not in text and new.day <= 12:
                new = date.fromordinal(FIRST_DAY + (value := move(value, DAYS, "date")))
            if "-" in text:
                return new.isoformat()
            fields = {year: f"{new.year}", month: f"{new.month:02}", day: f"{new.day:02}"}
            return next(c for c in text if not c.isdigit()).join(fields[i] for i in range(3))
    return None


def _email(text: str, move: Callable[[int, int, str], int]) -> str:
    """Letters of the name become letters and digits digits; its signs and the domain stay."""
    name, _, domain = text.lower().partition("@")
    sizes = [26 if c in LETTERS else 10 if c.isdigit() else 1 for c in name]
    value, total = 0, 1
    for c, size in zip(name, sizes, strict=True):
        value, total = value * size + (LETTERS.index(c) if size == 26 else int(c) if size == 10 else 0), total * size
    value, out = move(value, total, f"email{sizes}"), []
    for c, size in zip(reversed(name), reversed(sizes), strict=True):
        value, rest = divmod(value, size)
        out.append(LETTERS[rest] if size == 26 else str(rest) if size == 10 else c)
    return "".join(reversed(out)) + "@" + domain


FORMATS = {"email": _email, "date": _date, "address": _address, "phone": _phone, "number": _number}


def replace(text: str, permutation: Permutation, back: bool = False) -> tuple[str, dict[str, int]]:
    """``text`` with pseudonyms, and how many values of each kind it had; ``back`` restores the values."""
    counts = dict.fromkeys(KINDS, 0)

    def new(found: re.Match) -> str:
        kind = next(k for k in KINDS if found[k])
        value = FORMATS[kind](found[0], lambda v, size, salt: permutation.move(v, size, salt, back))
        counts[kind] += value is not None
        return found[0] if value is None else value

    return VALUES.sub(new, text), counts


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``(doc_id, n_<kind>..., text)`` for every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = Permutation(key)
        for batch in batches:
            done = [replace(text, permutation) for text in batch.column(1).to_pylist()]
            counts = [pa.array([c[kind] for _, c in done], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array([t for t, _ in done], pa.string())], ["doc_id", *(f"n_{k}" for k in KINDS), "text"])

    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "text string"])
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def document_pseudonyms(spark: SparkSession, data_dir: str, key: bytes = b"change me for each corpus") -> DataFrame:
    """All documents with their personal numbers, addresses and dates replaced."""
    return pseudonymise(spark.read.parquet(table_path(data_dir, "documents")), key)
