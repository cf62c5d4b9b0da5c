"""Keyed, format-preserving pseudonymization of personally identifiable information (PII).

Values are detected by regex and validated, for example by check digit or date parsing. All strings
of the same format are encoded as integers, a Feistel network permutes those integers, and each
value is replaced by the next valid one in the permutation. Equal values therefore get the same
pseudonym across documents, distinct values never collide, no value maps to itself, and the key
alone reverses the mapping. This takes one pass over the corpus, with no lookup table or shuffle.

Names and postal addresses have no fixed format and are not detected.
"""

from __future__ import annotations

import ipaddress
import math
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillwatch.llm.feistel import Feistel
from tillwatch.llm.workers import ship_library

# A replaceable span of text: (start offset, end offset, allowed values).
Field = tuple[int, int, Sequence[str]]

MONTHS = """
    January February March April May June July August September October November December
""".split()
_SHORT_MONTHS = [month[:3] for month in MONTHS if len(month) > 3]
_YEARS = [str(year) for year in range(1900, 2100)]

# Octets, days and months keep their number of digits.
_OCTETS = {
    width: [str(n) for n in range(256) if len(str(n)) == width] for width in (1, 2, 3)
}
_DAYS = {1: "123456789", 2: [f"{day:02d}" for day in range(1, 32)]}

_YEAR = r"(?:19|20)[0-9]{2}"
_DAY = r"(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "|".join(MONTHS + _SHORT_MONTHS)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_SIXTEEN_DIGITS = r"(?:[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3})"
_SECRET_NAME = r"\w{0,40}(?i:token|secret|password|passwd|(?:api|access)[_-]?key)"
_SECRET_ASSIGNMENT = rf"""{_SECRET_NAME}["']? {{0,8}}(?:[=:] {{0,8}}["']|= {{0,8}})"""
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[opsur]_|sk-|[sr]k_live_|xox[abps]-)"

# Integer encoding is quadratic in a value's length, so longer secrets are replaced in chunks.
_CHUNK_CHARACTERS = 512

# Every supported PII format contains one of these, so lines without a match can be skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@=:_-]|A[KS]IA|AIza")


@dataclass(frozen=True)
class PiiFormat:
    """Detection and replacement rules for a PII format. The prefix matched by ``lead`` is preserved."""

    kind: str
    pattern: str
    fields: Callable[[str], list[Field]]
    is_valid: Callable[[str], bool] = bool
    lead: str = ""


def _alphanumeric_fields(value: str) -> list[Field]:
    """Return one field per letter or digit, with replacements limited to the same script and case."""
    return [
        (i, i + 1, _get_alphabet(char))
        for i, char in enumerate(value)
        if char.isalnum()
    ]


@lru_cache(maxsize=4_096)
def _get_alphabet(char: str) -> str:
    block_start = ord(char) // 128 * 128
    block = map(chr, range(block_start, block_start + 128))
    category = unicodedata.category(char)
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )


def _hex_fields(value: str) -> list[Field]:
    fields = _alphanumeric_fields(value)
    return [
        (start, end, alphabet if alphabet.isdigit() else alphabet[:6])
        for start, end, alphabet in fields
    ]


def _email_fields(value: str) -> list[Field]:
    return _alphanumeric_fields(value.rpartition(".")[0])


def _account_fields(value: str) -> list[Field]:
    return _alphanumeric_fields(value)[2:]


def _card_fields(value: str) -> list[Field]:
    return _alphanumeric_fields(value)[1:]


def _octet_fields(value: str) -> list[Field]:
    return [
        (*match.span(), _OCTETS[len(match[0])])
        for match in re.finditer("[0-9]+", value)
    ]


def _date_fields(value: str) -> list[Field]:
    def get_choices(part: str) -> Sequence[str]:
        if part.isdigit():
            return _DAYS.get(len(part), _YEARS)
        return MONTHS if part in MONTHS else _SHORT_MONTHS

    return [
        (*match.span(), get_choices(match[0])) for match in re.finditer(r"\w+", value)
    ]


def passes_luhn(value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_date(value: str) -> bool:
    """Check for a valid calendar date. With slashes, both DD/MM/YYYY and MM/DD/YYYY are accepted."""
    first, second, third = re.findall(r"\w+", value)
    if first in _YEARS:
        return _is_valid_date(first, second, third)
    if not first.isdigit():
        return _is_valid_date(third, first, second)
    return _is_valid_date(third, second, first) or (
        "/" in value and _is_valid_date(third, first, second)
    )


def _is_valid_date(year: str, month: str, day: str) -> bool:
    abbreviations = [name[:3] for name in MONTHS]
    month_number = int(month) if month.isdigit() else abbreviations.index(month[:3]) + 1
    return _can_parse(date, int(year), month_number, int(day))


def _is_ipv6(value: str) -> bool:
    return _can_parse(ipaddress.IPv6Address, value) and any(map(str.isdigit, value))


def _can_parse(parser: Callable, *args: object) -> bool:
    try:
        parser(*args)
    except ValueError:
        return False
    return True


def _is_not_hex(value: str) -> bool:
    return bool(value.strip(string.hexdigits))


_HEX_SECRET = PiiFormat(
    "secret", r"[0-9a-fA-F]{8,}(?![\w+/-])", _hex_fields, lead=_SECRET_ASSIGNMENT
)

# If several formats match at the same position, the first to pass validation takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+'-]{0,127}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
        _email_fields,
    ),
    _HEX_SECRET,
    PiiFormat(
        "secret",
        r"[A-Za-z0-9_+/-]{8,}",
        _alphanumeric_fields,
        _is_not_hex,
        lead=_SECRET_ASSIGNMENT,
    ),
    PiiFormat("secret", r"[A-Za-z0-9_-]{16,}", _alphanumeric_fields, lead=_KEY_PREFIX),
    PiiFormat("iban", r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", _account_fields, is_iban),
    PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?",
        _account_fields,
        is_iban,
    ),
    PiiFormat("card", r"[2-6][0-9]{12,18}", _card_fields, passes_luhn),
    PiiFormat(
        "card", r"3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}", _card_fields, passes_luhn
    ),
    PiiFormat("card", _SIXTEEN_DIGITS, _card_fields, passes_luhn),
    # A mistyped card number is nearly as sensitive. Its pseudonym also fails the Luhn check.
    PiiFormat(
        "account", _SIXTEEN_DIGITS, _card_fields, lambda value: not passes_luhn(value)
    ),
    PiiFormat(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _alphanumeric_fields,
        is_social_security_number,
    ),
    PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _octet_fields),
    PiiFormat(
        "ip", r"[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}", _hex_fields, _is_ipv6
    ),
    PiiFormat("date", rf"{_YEAR}[-/]{_DAY}[-/]{_DAY}", _date_fields, is_date),
    PiiFormat("date", rf"{_DAY}[-/.]{_DAY}[-/.]{_YEAR}", _date_fields, is_date),
    PiiFormat(
        "date",
        rf"(?:{_DAY} (?:{_MONTH})|(?:{_MONTH}) {_DAY},?) {_YEAR}",
        _date_fields,
        is_date,
    ),
    PiiFormat(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}",
        _alphanumeric_fields,
        lead=r"(?:\+?1[ .-]?)?",
    ),
    PiiFormat(
        "phone",
        r"(?:\([0-9]{1,4}\) ?)?[0-9](?:[ -]?[0-9]){6,11}(?![-/:][0-9])",
        _alphanumeric_fields,
        lead=r"\+(?:[0-9]{1,3}[ -]|[17]|[0-9]{2})",
    ),
)

# A match must not be part of a longer word or dotted number, though a time may follow a date.
_BEFORE = r"(?<!\w)(?<![0-9]\.)"
_AFTER = r"(?:(?!\w|\.[0-9])|(?=T[0-9]{2}:))"
_PATTERNS = [re.compile(f"{fmt.lead}({fmt.pattern}){_AFTER}") for fmt in FORMATS]
_COMBINED_PATTERN = re.compile(
    f"{_BEFORE}(?:{'|'.join(fmt.lead + fmt.pattern for fmt in FORMATS)}){_AFTER}"
)


def pseudonymize(documents: DataFrame, key: bytes, *, undo: bool = False) -> DataFrame:
    """Pseudonymize the PII in ``text``, or restore it with ``undo``. Other columns are unchanged.

    Rows are processed independently. Nulls and texts without PII pass through unchanged.
    Only replacing a month name can change a text's length.
    """
    return documents.withColumn(
        "text", _pseudonymize_column(documents, key, undo)["text"]
    )


def audit_pseudonymization(documents: DataFrame, key: bytes) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and the ``kinds`` of PII replaced."""
    result_col = _pseudonymize_column(documents, key, undo=False).alias("replaced")
    return documents.select("doc_id", result_col).select("doc_id", "replaced.*")


def pseudonymize_text(
    text: str, key: bytes, undo: bool = False
) -> tuple[str, list[str]]:
    """Return the pseudonymized text and the PII kind of each replaced value."""
    parts, kinds = [], []
    for line in text.splitlines(keepends=True):
        last_end = 0
        for fmt, start, end in (
            _find_pii_spans(line) if _PREFILTER_PATTERN.search(line) else ()
        ):
            parts += [
                line[last_end:start],
                _pseudonymize_value(fmt, line[start:end], key, -1 if undo else 1),
            ]
            kinds.append(fmt.kind)
            last_end = end
        parts.append(line[last_end:])
    return "".join(parts), kinds


def _find_pii_spans(line: str) -> Iterator[tuple[PiiFormat, int, int]]:
    position = 0
    while candidate := _COMBINED_PATTERN.search(line, position):
        position = candidate.start() + 1
        for fmt, pattern in zip(FORMATS, _PATTERNS):
            if (match := pattern.match(line, candidate.start())) and fmt.is_valid(
                match[1]
            ):
                yield fmt, *match.span(1)
                position = match.end()
                break


def _pseudonymize_value(fmt: PiiFormat, value: str, key: bytes, step: int) -> str:
    """Pseudonymize one value, splitting long secrets into chunks of nearly equal length."""
    n_chunks = math.ceil(len(value) / _CHUNK_CHARACTERS)
    if fmt.kind != "secret" or n_chunks == 1:
        return _permute_value(fmt, value, key, fmt.kind, step)
    chunks = []
    for i in range(n_chunks):
        chunk = value[i * len(value) // n_chunks : (i + 1) * len(value) // n_chunks]
        # Preserve whether each chunk is hexadecimal, or undo could misdetect the secret's format.
        chunk_fmt = fmt if fmt.is_valid(chunk) else _HEX_SECRET
        chunks.append(
            _permute_value(chunk_fmt, chunk, key, f"{fmt.kind}:{len(value)}:{i}", step)
        )
    return "".join(chunks)


def _permute_value(
    fmt: PiiFormat, value: str, key: bytes, tweak: str, step: int
) -> str:
    """Return the next or previous valid value of the same format in the keyed permutation."""
    fields, rank = fmt.fields(value), 0
    for start, end, choices in fields:
        rank = rank * len(choices) + choices.index(value[start:end])
    permutation = Feistel(
        key, tweak, math.prod(len(choices) for _, _, choices in fields)
    )
    position = permutation.forward(rank)
    while True:
        position = (position + step) % permutation.size
        candidate = value
        rank = permutation.backward(position)
        for start, end, choices in reversed(fields):
            rank, choice_index = divmod(rank, len(choices))
            candidate = candidate[:start] + choices[choice_index] + candidate[end:]
        if fmt.is_valid(candidate):
            return candidate


def _pseudonymize_column(documents: DataFrame, key: bytes, undo: bool) -> Column:
    if not key:
        raise ValueError("pseudonyms need a key")
    ship_library(documents.sparkSession)
    result_type = pa.struct({"text": pa.string(), "kinds": pa.list_(pa.string())})

    @arrow_udf("text string, kinds array<string>")
    def pseudonymize_udf(batch: pa.Array) -> pa.Array:
        texts = (text.as_py() for text in batch)
        results = (
            pseudonymize_text(text, key, undo) if text else (text, []) for text in texts
        )
        return pa.array(results, result_type, size=len(batch))

    return pseudonymize_udf("text")
