"""Format-preserving pseudonyms for personal data, in one projection of built-in functions.

A value that passes its format's validation is replaced by another valid value of the same shape, under a keyed
permutation. So equal values stay linked across documents and different ones stay apart, with no table of values and no
shuffle. Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates, e-mail addresses and access
keys are covered. Like any permutation, it maps a value to itself now and then: about one in all those of a shape.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    format_string,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from visitodds.llm.expressions import bind, with_struct_fields
from visitodds.llm.feistel import ALPHANUMERIC, FeistelCipher, interleave

# The 17 * 4297 days of the years 1900 to 2099.
_MIN_DATE = datetime.date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# The lowest IPv4 octet of one, two and three digits, and how many there are of each length.
_OCTET_MINIMUMS = (0, 10, 100)
_OCTET_COUNTS = (10, 90, 156)

# Social security numbers have areas 1 to 899 except one, groups 1 to 99 and serials 1 to 9999.
_INVALID_SSN_AREA = 666
_SSN_RADICES = (898, 99, 9999)

# Random letters and digits have about 0.62 runs of one class per character, and names in camel case about 0.3.
_CHAR_CLASS_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+"
_MIN_RUNS_PERCENT = 40


@dataclass(frozen=True)
class PiiFormat:
    """``pattern`` finds candidates. ``pseudonym`` gives a candidate's replacement, or null if it isn't valid."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _numbers(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _in_range(symbols: Column, radices: Column) -> Column:
    return array_min(
        zip_with(
            symbols, radices, lambda symbol, radix: (symbol >= 0) & (symbol < radix)
        )
    )


def _with_luhn_digit(body: Column) -> Column:
    def weighted(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(reverse(_numbers(body, "[0-9]")), weighted)
    return concat(
        body,
        pmod(-aggregate(terms, lit(0), lambda total, term: total + term), 10).cast(
            "string"
        ),
    )


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """The first digit, which names the industry, stays. The check digit is computed anew."""
    first = substring(value, 1, 1)
    middle = substring(value, 2, length(value) - 2)
    is_valid = _with_luhn_digit(concat(first, middle)) == value
    return when(
        is_valid, bind(concat(first, cipher.permute_text(middle)), _with_luhn_digit)
    )


def _with_iban_digits(country: Column, account: Column) -> Column:
    def carry(rest: Column, character: Column) -> Column:
        return (
            rest * when(character <= "9", 10).otherwise(100)
            + conv(character, 36, 10).cast("int")
        ) % 97

    rotated = regexp_extract_all(
        concat(account, country, lit("00")), lit(ALPHANUMERIC), 0
    )
    return format_string(
        "%s%02d%s", country, 98 - aggregate(rotated, lit(0), carry), account
    )


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """The country stays. The check digits are computed anew."""
    complete = partial(_with_iban_digits, substring(value, 1, 2))
    account = substr(value, lit(5))
    return when(
        complete(account) == value, bind(cipher.permute_text(account), complete)
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def spelled(new: Column) -> Column:
        new_area = new[0] + when(new[0] + 1 < _INVALID_SSN_AREA, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    parts = _numbers(value, "[0-9]+")
    radices = lit(list(_SSN_RADICES))
    area = parts[0]
    symbols = array(
        area - when(area < _INVALID_SSN_AREA, 1).otherwise(2),
        parts[1] - 1,
        parts[2] - 1,
    )
    return when(
        (area != _INVALID_SSN_AREA) & _in_range(symbols, radices),
        bind(cipher.permute(symbols, radices), spelled),
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The country code stays, as far as its first two digits. A number has 8 to 15 digits."""
    code = regexp_extract(value, r"^(\+[17]|\+\d\d|1(?=(\D*\d){10})|)", 1)
    national = substr(value, length(code) + 1)
    return when(
        size(_numbers(value, "[0-9]")).between(8, 15),
        concat(code, cipher.permute_text(national)),
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Every octet keeps its number of digits. Octets beyond 255 or with a leading zero make no address."""

    def by_length(table: Sequence[int]) -> Column:
        return transform(
            split(value, r"\."),
            lambda octet: element_at(lit(list(table)), length(octet)),
        )

    floors = by_length(_OCTET_MINIMUMS)
    radices = by_length(_OCTET_COUNTS)
    symbols = zip_with(
        _numbers(value, "[0-9]+"), floors, lambda octet, floor: octet - floor
    )
    octets = zip_with(
        cipher.permute(symbols, radices),
        floors,
        lambda new, floor: (new + floor).cast("string"),
    )
    return when(_in_range(symbols, radices), array_join(octets, "."))


def _pseudonymise_date(layout: str, value: Column, cipher: FeistelCipher) -> Column:
    """A day becomes the same other day in every layout."""
    fields = (
        substring(value, layout.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    )
    day = datediff(concat_ws("-", *fields).try_cast("date"), lit(_MIN_DATE))
    radices = lit(list(_DAY_RADICES))
    low = _DAY_RADICES[1]
    symbols = array(F.floor(day / low), day % low)
    moved = bind(
        cipher.permute(symbols, radices),
        lambda new: (new[0] * low + new[1]).cast("int"),
    )
    return when(
        _in_range(symbols, radices),
        F.date_format(date_add(lit(_MIN_DATE), moved), layout),
    )


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Only the top-level domain stays."""
    ending = substring_index(value, ".", -1)
    return concat(
        cipher.permute_text(left(value, length(value) - length(ending))), ending
    )


def _pseudonymise_access_key(value: Column, cipher: FeistelCipher) -> Column:
    """A key has digits and both cases, unlike a hexadecimal checksum, and changes class more often than a name."""
    is_mixed = value.rlike("^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])")
    is_random = 100 * regexp_count(
        value, lit(_CHAR_CLASS_RUN_PATTERN)
    ) >= _MIN_RUNS_PERCENT * length(value)
    return when(is_mixed & is_random, cipher.permute_text(value))


def date_format(layout: str) -> PiiFormat:
    """Real days of the years 1900 to 2099, written with ``yyyy``, ``MM``, ``dd`` and separators."""
    return PiiFormat(
        "date",
        re.sub("[yMd]", r"\\d", re.escape(layout)),
        partial(_pseudonymise_date, layout),
    )


# Where several formats fit, the first that finds the value valid is taken. So 03/04/2020 is read month first.
DEFAULT_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}\d)?)",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    PiiFormat("social_security_number", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[1-9](?:\d{7,14}|(?:[ .-]?\(?\d\)?){6,13}[ .-]?\d(?![-/]\d))",
        _pseudonymise_phone,
    ),
    PiiFormat("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    *map(
        date_format,
        ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"),
    ),
    PiiFormat("access_key", ALPHANUMERIC + "{32,128}+", _pseudonymise_access_key),
)


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = DEFAULT_FORMATS
) -> DataFrame:
    """Every row with pseudonyms in its whole ``text`` and their number in ``n_pseudonyms``, replacing such a column.

    The text keeps its length. Invalid candidates, and those that are part of a longer word or dotted number, stay as
    they are. A null text stays null and has no pseudonyms. No other column is read, so nulls there and repeated rows
    pass through, and no rows give no rows. Keys derived from the secret are part of the query plan, so guard event logs
    as you guard the secret.
    """
    return with_struct_fields(docs, pseudonymise_text(col("text"), secret, formats))


def pseudonymise_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = DEFAULT_FORMATS
) -> Column:
    """What ``pseudonymise`` makes of any text column, as a struct of ``text`` and ``n_pseudonyms``."""
    if not secret or not formats:
        raise ValueError("Pseudonyms need a secret and at least one format.")
    alternatives = "|".join(f"(?:{form.pattern})" for form in formats)
    candidate = rf"(?<!{ALPHANUMERIC})(?!(?<=\d\.)\d)(?:{alternatives})(?:(?=T\d\d:)|(?!{ALPHANUMERIC}|(?<=\d)\.\d))"

    def pseudonym(value: Column) -> Column:
        def attempt(form: PiiFormat) -> Column:
            return when(
                value.rlike(rf"\A(?:{form.pattern})\z"),
                form.pseudonym(value, FeistelCipher(secret, form.kind)),
            )

        return struct(value.alias("old"), coalesce(*map(attempt, formats)).alias("new"))

    def rewritten(found: Column) -> Column:
        count = size(array_compact(found["new"])).cast("long")
        values = transform(found, lambda change: coalesce(change["new"], change["old"]))
        new_text = when(
            count > 0, interleave(split(text, candidate), values)
        ).otherwise(text)
        return struct(new_text.alias("text"), count.alias("n_pseudonyms"))

    candidates = regexp_extract_all(coalesce(text, lit("")), lit(candidate), 0)
    return bind(transform(candidates, pseudonym), rewritten)
