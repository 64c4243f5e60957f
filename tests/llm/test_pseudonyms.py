"""Test that pseudonyms preserve format, validity and referential integrity. All PII and secrets here are synthetic."""

import datetime
import ipaddress
import re
from itertools import groupby, product

import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from visitodds.llm.feistel import FeistelCipher
from visitodds.llm.pseudonyms import pseudonymise
from visitodds.llm.queries import SECRET_SETTING, pseudonymised_documents

SECRET = "made-up secret"


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(number: str) -> bool:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in (number[4:] + number[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def is_access_key(text: str) -> bool:
    char_classes = shape(text)
    return set(char_classes) == set("0Aa") and 10 * len(
        list(groupby(char_classes))
    ) >= 4 * len(text)


def make_date_validator(date_format: str):
    return (
        lambda text: 1900 <= datetime.datetime.strptime(text, date_format).year < 2100
    )


PII_VALIDATORS = {
    "4111111111111111": passes_luhn,
    "4111 1111 1111 1111": passes_luhn,
    "3782-822463-10005": passes_luhn,
    "GB82WEST12345698765432": is_iban,
    "GB82 WEST 1234 5698 7654 32": is_iban,
    "123-45-6789": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "+1 (202) 555-0143": re.compile(r"\+1 ").match,
    "202.555.0143": bool,
    "+12025550143": re.compile(r"\+1").match,
    "+44 20 7946 0958": re.compile(r"\+44 ").match,
    "192.0.2.17": ipaddress.IPv4Address,
    "2024-02-29": make_date_validator("%Y-%m-%d"),
    "29.02.2024": make_date_validator("%d.%m.%Y"),
    "02/29/2024": make_date_validator("%m/%d/%Y"),
    "29/02/2024": make_date_validator("%d/%m/%Y"),
    "1900/01/01": make_date_validator("%Y/%m/%d"),
    "jo.doe+7@mail.example.com": re.compile(r".*\.com").fullmatch,
    "Jo.Doe+7@Mail.Example.com": re.compile(r".*\.com").fullmatch,
    "mAdE0uP1kEy2fOr3tEsT4mAdE5uP6kEy7": is_access_key,
}
NON_PII_VALUES = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-45-6789",
    "123-00-6789",
    "900-45-6789",
    "256.1.1.1",
]
NON_PII_VALUES += [
    "01.2.3.4",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "2100-01-01",
    "13/13/2020",
    "x4111111111111111",
]
NON_PII_VALUES += [
    "0.4111111111111111",
    "Version 2.0.",
    "a@b",
    "1,234,567",
    "+12",
    "100 200 3000",
]
NON_PII_VALUES += [
    "AbstractSingletonProxyFactoryBean2",
    "0a1b2c3d4e" * 4,
    "aB3" * 10,
    "aB3" * 50,
]


def shape(text: str) -> str:
    return re.sub("[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def collect_pseudonymised(spark, texts, secret: str = SECRET) -> list:
    return pseudonymise(documents(spark, texts), secret).orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    return dict(
        zip(
            PII_VALIDATORS,
            (row.text for row in collect_pseudonymised(spark, PII_VALIDATORS)),
            strict=True,
        )
    )


@pytest.mark.parametrize("radices", [(2, 3), (10, 26, 7), (17, 97)])
def test_feistel_network_is_a_permutation(spark, radices):
    plaintexts = [list(symbols) for symbols in product(*map(range, radices))]
    df = spark.createDataFrame(
        [(symbols,) for symbols in plaintexts], "symbols array<int>"
    )
    permuted = FeistelCipher(SECRET, "any").permute(df.symbols, lit(list(radices)))
    ciphertexts = [row[0] for row in df.select(permuted).collect()]
    assert sorted(ciphertexts) == plaintexts
    assert (
        sum(
            plaintext == ciphertext
            for plaintext, ciphertext in zip(plaintexts, ciphertexts, strict=True)
        )
        < 6
    )


@pytest.mark.parametrize("value", PII_VALIDATORS)
def test_pseudonym_changes_value_and_preserves_format_and_validity(pseudonyms, value):
    assert pseudonyms[value] != value
    assert shape(pseudonyms[value]) == shape(value)
    assert PII_VALIDATORS[value](pseudonyms[value])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    def normalised_pseudonym(value: str) -> str:
        return re.sub(r"\W", "", pseudonyms[value]).lower()

    assert normalised_pseudonym("4111111111111111") == normalised_pseudonym(
        "4111 1111 1111 1111"
    )
    assert normalised_pseudonym("GB82WEST12345698765432") == normalised_pseudonym(
        "GB82 WEST 1234 5698 7654 32"
    )
    assert (
        normalised_pseudonym("+1 (202) 555-0143")
        == normalised_pseudonym("+12025550143")
        == "1" + normalised_pseudonym("202.555.0143")
    )
    assert normalised_pseudonym("jo.doe+7@mail.example.com") == normalised_pseudonym(
        "Jo.Doe+7@Mail.Example.com"
    )
    assert (
        pseudonyms["2024-02-29"].split("-") == pseudonyms["29.02.2024"].split(".")[::-1]
    )


def test_detects_adjacent_pii_and_pii_in_long_texts(spark, pseudonyms):
    templates = [
        "{} {}",
        "({}), {}.",
        "é{}###\n{}!!",
        " ".join(generate_words(1, 300)) + " {} and {}",
    ]
    cases = [
        (template, pair)
        for template in templates
        for pair in product(PII_VALIDATORS, repeat=2)
    ]
    cases.append(
        (
            " ".join(generate_words(2, 100_000)) + " {} {}T10:00",
            ("192.0.2.17", "2024-02-29"),
        )
    )
    rows = collect_pseudonymised(
        spark, [template.format(*pair) for template, pair in cases]
    )
    assert [row[1:] for row in rows] == [
        (template.format(*map(pseudonyms.get, pair)), 2) for template, pair in cases
    ]


def test_pseudonyms_are_collision_free_and_depend_on_secret(spark, pseudonyms):
    addresses = [
        f"1.2.{third}.{fourth}" for third in range(10) for fourth in range(256)
    ]
    *ip_pseudonyms, card_pseudonym = (
        row.text
        for row in collect_pseudonymised(
            spark, [*addresses, "4111111111111111"], "another secret"
        )
    )
    assert len(set(map(ipaddress.IPv4Address, ip_pseudonyms))) == len(addresses)
    assert card_pseudonym != pseudonyms["4111111111111111"]


def test_non_pii_and_edge_case_texts_are_unchanged(spark):
    texts = [
        *NON_PII_VALUES,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a." * 100_000,
        "1" * 100_000,
        "+1 " * 30_000,
        "a@" * 50_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_pseudonyms"
    )
    assert pseudonymise(docs, SECRET).collect() == [(None, text, 0) for text in texts]
    assert collect_pseudonymised(spark, []) == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(docs, "")


def test_pseudonymises_sample_documents_without_python_udfs_or_shuffles(
    spark, medium_dir, sample_texts, configure, capsys
):
    configure(SECRET_SETTING, SECRET)
    result = pseudonymised_documents(spark, medium_dir)
    pii_pattern = re.compile(
        r"[a-z]*\.\d+@[a-z0-9.]+com|\+1 \(\d+\) \d+-\d+|\b\d+\.\d+\.\d+\.\d+|\b[2-6]\d{15}\b",
        re.I,
    )
    for row in result.collect():
        original = sample_texts[row.doc_id]
        pii_values = [
            value
            for value in pii_pattern.findall(original)
            if not value.isdigit() or passes_luhn(value)
        ]
        pii_values += filter(
            is_access_key, re.findall(r'"([0-9A-Za-z]{40})"', original)
        )
        assert row.n_pseudonyms == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert shape(row.text) == shape(original) and (
            pii_values or row.text == original
        )
    result.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
