"""A keyed permutation of mixed-radix numbers as a Feistel network, made of built-in functions."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    char,
    concat,
    concat_ws,
    conv,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from visitodds.llm.expressions import bind

ALPHANUMERIC = "[0-9A-Za-z]"
_NUM_ROUNDS = 10
_HEX_DIGITS_PER_DRAW = 15


def interleave(gaps: Column, values: Column) -> Column:
    """Put a text together again from what ``split`` left of it and a value for each place where it was split."""
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )


class FeistelCipher:
    """The permutations for one secret and one kind of value. Other kinds and other shapes get unrelated ones."""

    def __init__(self, secret: str, kind: str) -> None:
        self._key = hmac.new(secret.encode(), kind.encode(), hashlib.sha256).hexdigest()

    def permute(self, symbols: Column, radices: Column) -> Column:
        """Map two or more symbols, each below its radix, one-to-one to symbols below the same radices.

        The halves are the even and the odd positions. In turn, each half has keyed SHA-256 draws from the other added
        to it, modulo the radices. Subtracting them undoes a step, so no two inputs can meet.
        """

        def network(bases: Column) -> Column:
            def step(state: Column, number: Column) -> Column:
                resting = F.filter(
                    state, lambda _, position: position % 2 != number % 2
                )
                parts = (part.cast("string") for part in (bases, number, resting))
                seed = sha2(concat_ws("|", lit(self._key), *parts), 256)
                return bind(
                    seed, lambda drawn: _apply_round(state, bases, number % 2, drawn)
                )

            return aggregate(
                sequence(lit(1), lit(_NUM_ROUNDS)), symbols.cast("array<long>"), step
            )

        return bind(radices, network)

    def permute_text(self, text: Column) -> Column:
        """Permute the ASCII digits and letters as one value. Each keeps its class and case, and all else stays."""

        def first_code(code: Column) -> Column:
            return (
                when(code <= ord("9"), ord("0"))
                .when(code <= ord("Z"), ord("A"))
                .otherwise(ord("a"))
            )

        def replaced(codes: Column) -> Column:
            symbols = transform(codes, lambda code: code - first_code(code))
            radices = transform(
                codes, lambda code: when(code <= ord("9"), 10).otherwise(26)
            )
            return zip_with(
                self.permute(symbols, radices),
                codes,
                lambda new, code: char(new + first_code(code)),
            )

        codes = transform(
            regexp_extract_all(text, lit(ALPHANUMERIC), 0), lambda found: F.ascii(found)
        )
        return interleave(split(text, ALPHANUMERIC), bind(codes, replaced))


def _apply_round(state: Column, radices: Column, half: Column, seed: Column) -> Column:
    def shift(symbol: Column, position: Column) -> Column:
        digest = sha2(concat(seed, position.cast("string")), 256)
        draw = conv(substring(digest, 1, _HEX_DIGITS_PER_DRAW), 16, 10).cast("long")
        return when(
            position % 2 == half, (symbol + draw) % radices[position]
        ).otherwise(symbol)

    return transform(state, shift)
