"""Replace personal data by pseudonyms of the same format. Built-in functions only.

A value that passes its format's validation is read as a list of digits, each with its own radix. A
keyed Feistel network permutes that list, and the result is written back between the value's own
separators, with a fresh check digit where the format has one. So a pseudonym is as valid as the
value was, equal values stay equal across documents and spellings, different ones stay different,
and no table of values is needed. Whoever has the key can undo it.
"""

import hashlib
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    month,
    overlay,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_make_timestamp_ntz,
    upper,
    when,
    year,
    zip_with,
)

from haulsheet.functions.expressions import bind

FEISTEL_ROUNDS = 10

# Dates from 1900 to 2099 are permuted: 17 * 4297 days.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# A character of a mailbox name is replaced by one of the same alphabet, in the same case.
ALPHABETS = (digits, ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")


@dataclass(frozen=True)
class PiiFormat:
    """A kind of value: how to find and validate it, read its digits, and write other digits in."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _digit(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _to_decimal_digits(numbers: Column) -> Column:
    return transform(numbers, lambda number: _digit(number, 10))


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """The text with the n-th match of a pattern replaced by the n-th replacement."""
    pieces = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return concat_ws("", pieces)


def _luhn_remainder(numbers: Column) -> Column:
    weighed = transform(
        reverse(numbers),
        lambda n, at: when(at % 2 == 0, n).when(n < 5, 2 * n).otherwise(2 * n - 9),
    )
    return aggregate(weighed, lit(0), lambda total, n: total + n) % 10


def _read_card(value: Column) -> Column:
    return _to_decimal_digits(
        F.slice(_extract_numbers(value), 2, size(_extract_numbers(value)) - 2)
    )


def _write_card(value: Column, new: Column) -> Column:
    """The first digit stays, and the last one restores the value's Luhn remainder."""
    body = array_prepend(new, _extract_numbers(value)[0])
    check = _luhn_remainder(_extract_numbers(value)) - _luhn_remainder(
        array_append(body, 0)
    )
    return _replace_matches(value, "[0-9]", array_append(body, pmod(check, lit(10))))


def _iban_remainder(value: Column) -> Column:
    def append(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    turned = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(regexp_extract_all(turned, lit("[A-Z0-9]"), 0), lit(0), append)


def _write_iban(value: Column, new: Column) -> Column:
    def checked(blank: Column) -> Column:
        return overlay(blank, format_string("%02d", 98 - _iban_remainder(blank)), 3)

    return bind(_replace_matches(value, "[0-9]", concat(lit([0, 0]), new)), checked)


def _write_phone(value: Column, new: Column) -> Column:
    """The last nine digits change, so a number is linked with and without its country code."""
    kept = F.slice(_extract_numbers(value), 1, size(_extract_numbers(value)) - 9)
    return _replace_matches(value, "[0-9]", concat(kept, new))


def _read_ssn(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value, "[0-9]+")[at] - 1 for at in range(3))
    issued = area - (area >= 666).cast("int")
    return array(_digit(issued, 898), _digit(group, 99), _digit(serial, 9999))


def _write_ssn(value: Column, new: Column) -> Column:
    area = new[0] + (new[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area + 1, new[1] + 1, new[2] + 1)


def _octet_floor(octet: Column) -> Column:
    """The lowest octet that is written with as many digits."""
    return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _read_ip(value: Column) -> Column:
    return transform(
        _extract_numbers(value, "[0-9]+"),
        lambda n: _digit(
            n - _octet_floor(n), when(n < 10, 10).when(n < 100, 90).otherwise(156)
        ),
    )


def _write_ip(value: Column, new: Column) -> Column:
    octets = zip_with(
        _extract_numbers(value, "[0-9]+"), new, lambda old, n: _octet_floor(old) + n
    )
    return _replace_matches(value, "[0-9]+", octets)


def _date_format(pattern: str, order: str) -> PiiFormat:
    """Dates of three numbers, in the given order of ``y``, ``m`` and ``d``."""
    eras, era_days = DAY_RADICES

    def day_number(value: Column) -> Column:
        parts = (_extract_numbers(value, "[0-9]+")[order.index(part)] for part in "ymd")
        day = try_make_timestamp_ntz(*parts, lit(0), lit(0), lit(0)).cast("date")
        return datediff(day, lit(FIRST_DAY))

    def read(value: Column) -> Column:
        days = day_number(value)
        return array(
            _digit(floor(days / era_days), eras), _digit(days % era_days, era_days)
        )

    def write(value: Column, new: Column) -> Column:
        day = date_add(lit(FIRST_DAY), new[0] * era_days + new[1])
        parts = {"y": year(day), "m": month(day), "d": F.day(day)}
        padded = zip_with(
            array(*(parts[part].cast("string") for part in order)),
            split(value, "[^0-9]"),
            lambda part, old: lpad(part, greatest(length(part), length(old)), "0"),
        )
        return _replace_matches(value, "[0-9]+", padded)

    def valid(value: Column) -> Column:
        return day_number(value).between(0, eras * era_days - 1)

    return PiiFormat("date", pattern, valid, read, write)


_MAILBOX_CHARACTER = f"[{''.join(ALPHABETS)}{''.join(ALPHABETS[1:]).upper()}](?=.*@)"


def _alphabet_for(character: Column) -> Column:
    return F.filter(
        lit(list(ALPHABETS)), lambda letters: letters.contains(lower(character))
    )[0]


def _read_email(value: Column) -> Column:
    return transform(
        regexp_extract_all(value, lit(_MAILBOX_CHARACTER), 0),
        lambda c: _digit(
            position(lower(c), _alphabet_for(c)) - 1, length(_alphabet_for(c))
        ),
    )


def _write_email(value: Column, new: Column) -> Column:
    def character(old: Column, number: Column) -> Column:
        letter = substr(_alphabet_for(old), number + 1, lit(1))
        return when(old == lower(old), letter).otherwise(upper(letter))

    old = regexp_extract_all(value, lit(_MAILBOX_CHARACTER), 0)
    return _replace_matches(value, _MAILBOX_CHARACTER, zip_with(old, new, character))


_SIXTEEN_DIGITS = r"\d{16}|\d{4}(?:[ -]\d{4}){3}"

# A value takes the first format that it fits and is valid in.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\pL\pN][\pL\pN._%+-]{0,63}+@[\pL\pN-]++(?:\.[\pL\pN-]++){1,126}+",
        lambda value: value.rlike(r"\.\pL[^.]+$"),
        _read_email,
        _write_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?\d{1,3})?",
        lambda value: _iban_remainder(value) == 1,
        lambda value: _to_decimal_digits(_extract_numbers(substr(value, lit(5)))),
        _write_iban,
    ),
    PiiFormat(
        "card",
        rf"\d{{13,19}}|{_SIXTEEN_DIGITS}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}",
        lambda value: _luhn_remainder(_extract_numbers(value)) == 0,
        _read_card,
        _write_card,
    ),
    # Sixteen digits that fail the Luhn test: an account, or a card that one slip keeps from valid.
    PiiFormat(
        "account",
        _SIXTEEN_DIGITS,
        lambda value: _luhn_remainder(_extract_numbers(value)) != 0,
        _read_card,
        _write_card,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){9,14}",
        lambda value: ~value.startswith("+0"),
        lambda value: _to_decimal_digits(F.slice(_extract_numbers(value), -9, 9)),
        _write_phone,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        _read_ssn,
        _write_ssn,
    ),
    PiiFormat(
        "ip",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        lambda value: (array_max(_extract_numbers(value, "[0-9]+")) < 256)
        & ~value.rlike(r"\b0\d"),
        _read_ip,
        _write_ip,
    ),
    _date_format(r"\d{4}-\d\d-\d\d", "ymd"),
    _date_format(r"\d\d?/\d\d?/\d{4}", "mdy"),
    _date_format(r"\d\d?\.\d\d?\.\d{4}", "dmy"),
)

PII_KINDS = tuple(dict.fromkeys(form.kind for form in PII_FORMATS))


def feistel_permute(numerals: Column, secret: Column, inverse: bool = False) -> Column:
    """The values of an ``array<struct<value, radix>>``, permuted among all with these radices.

    The halves are the even and the odd positions. Each pass adds to every digit of one half,
    modulo its radix, a SHA-384 of the secret, the pass, the position and the other half.
    """
    passes = list(range(FEISTEL_ROUNDS))

    def apply(current: Column, number: Column) -> Column:
        def moves(at: Column) -> Column:
            return (at + number) % 2 == 0

        def shifted(seed: Column, digit: Column, at: Column) -> Column:
            digest = sha2(concat_ws(":", seed, at), 384)
            shift = conv(left(digest, lit(15)), 16, 10).cast("long")
            value = pmod(digit.value + (-shift if inverse else shift), digit.radix)
            return when(moves(at), _digit(value, digit.radix)).otherwise(digit)

        fixed = transform(
            current, lambda d, at: when(moves(at), d.radix).otherwise(d.value)
        )
        return bind(
            concat_ws(":", secret, number, fixed.cast("array<string>")),
            lambda seed: transform(current, lambda digit, at: shifted(seed, digit, at)),
        )

    start = numerals.cast("array<struct<value: int, radix: int>>")
    return aggregate(lit(passes[::-1] if inverse else passes), start, apply).value


def pseudonymize(
    documents: DataFrame,
    key: str,
    kinds: Collection[str] = PII_KINDS,
    inverse: bool = False,
) -> DataFrame:
    """The documents with pseudonyms in ``text``, and the kind of each in ``pii_kinds``.

    Values that fail validation stay, and so does a null text. With ``inverse`` and the same key,
    pseudonyms turn back into the values; only a day or month may have gained a leading zero. Each
    row is handled where it is read. A digest of the key appears in the query plan, so guard plans
    and event logs like the key itself.
    """
    if not key or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"A key is needed, and at least one kind of {PII_KINDS}")
    forms = [form for form in PII_FORMATS if form.kind in kinds]
    any_form = "|".join(form.pattern for form in forms)
    candidate = rf"(?<![\pL\pN])(?<!\d\.)(?:{any_form})(?:(?=T\d)|(?![\pL\pN]|\.\d))"
    secret = hashlib.sha256(key.encode()).hexdigest()

    def by_form(found: Column, outcome: Callable[[PiiFormat], Column]) -> Column:
        cases = enumerate(forms)
        return reduce(
            lambda so_far, c: so_far.when(found.form == c[0], outcome(c[1])), cases, F
        )

    def classify(value: Column) -> Column:
        fits = (
            when(value.rlike(f"^(?:{form.pattern})$"), when(form.valid(value), number))
            for number, form in enumerate(forms)
        )
        return struct(value.alias("value"), coalesce(*fits).alias("form"))

    def kind(found: Column) -> Column:
        return get(lit([form.kind for form in forms]), found.form)

    def pseudonym(found: Column) -> Column:
        numerals = by_form(found, lambda form: form.read(found.value))
        written = bind(
            feistel_permute(numerals, concat(lit(secret), kind(found)), inverse),
            lambda new: by_form(found, lambda form: form.write(found.value, new)),
        )
        return coalesce(written, found.value)

    text = col("document.text")
    found = col("found")
    values = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(candidate), 0))
    replaced = when(
        size(found) > 0, _replace_matches(text, candidate, transform(found, pseudonym))
    )
    document = (
        col("document")
        .withField("text", replaced.otherwise(text))
        .withField("pii_kinds", array_compact(transform(found, kind)))
    )
    return (
        documents.select(struct("*").alias("document"))
        .withColumn("found", transform(values.otherwise(array()), classify))
        .select(document.alias("document"))
        .select("document.*")
    )
