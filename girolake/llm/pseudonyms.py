"""Format-preserving pseudonymisation of personally identifiable information (PII).

A single regex finds candidates, a check digit or range check validates them, and a Feistel network
keyed with SHA-256 permutes each within its format. A card number becomes another valid card
number and a date another date. The mapping is one-to-one and deterministic across documents and
runs, and needs no lookup table or shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import let, literal
from girolake.llm.documents import with_struct_fields
from girolake.llm.feistel import FeistelCipher

# Each character is replaced with one from the same range: digits, ASCII letters, accented Latin
# letters or Cyrillic letters. All other characters are left unchanged.
_ALPHABETS = ("0-9", "A-Z", "a-z", "À-Ö", "Ø-Þ", "ß-ö", "ø-ÿ", "Ā-ſ", "А-Я", "а-я")
_SYMBOLS = "".join(_ALPHABETS)

_FIRST_DAY = date(1900, 1, 1)
_END_DAY = date(2100, 1, 1)
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_LAYOUTS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} [1-9]\d?, {_YEAR}",
    "d MMMM yyyy": rf"[1-9]\d? {_MONTH} {_YEAR}",
}
_OCTET = r"(?:0|[1-9]\d{0,2})"
_SECRET_LABEL = (
    r"""(?:(?i:api[_-]?key|secret|token|password)["']? ?[:=] ?["']?|AKIA|ghp_)"""
)


@dataclass(frozen=True)
class _PiiFormat:
    """How to detect and replace one PII format. Expressions refer to the match as ``value``."""

    kind: str
    pattern: str
    replacement: Callable[[FeistelCipher], str]
    is_valid: str = "true"


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text``, and add ``n_replaced`` and the sorted ``replaced_kinds``.

    Covers email addresses, labelled secrets, card numbers, IBANs, phone numbers, US social security
    numbers, IPv4 addresses, and dates from 1900 to 2099. Values that fail validation are left
    unchanged. Rows are processed independently: null text stays null, and duplicate rows produce
    identical output.

    Anyone with ``key``, or with access to the job's query plan, can reverse the replacement.
    """
    return with_struct_fields(docs, F.expr(_build_replacement_expr(key, inverse=False)))


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymise`.

    The round trip is exact, except for slash-separated dates in formats other than MM/dd/yyyy,
    whose pseudonyms may be misread as MM/dd/yyyy.
    """
    return with_struct_fields(docs, F.expr(_build_replacement_expr(key, inverse=True)))


def _build_replacement_expr(key: str, inverse: bool) -> str:
    formats = _build_pii_formats()
    alternatives = "|".join(fmt.pattern for fmt in formats)
    candidate_pattern = literal(
        rf"(?<![{_SYMBOLS}])(?<!\d\.)(?:{alternatives})(?!\.?\d)"
    )
    when_clauses = " ".join(
        f"WHEN value RLIKE {literal(f'^(?:{fmt.pattern})$')} AND {fmt.is_valid} THEN struct("
        f"'{fmt.kind}' AS kind, {fmt.replacement(_build_cipher(key, fmt.kind, inverse))} AS text)"
        for fmt in formats
    )
    case_expr = (
        f"CASE {when_clauses} ELSE struct(string(NULL) AS kind, value AS text) END"
    )
    replaced_text = _interleave(f"split(text, {candidate_pattern})", "found.text")
    return let(
        f"struct(if(size(kinds) = 0, text, {replaced_text}) AS text, bigint(size(kinds)) AS n_replaced,"
        " sort_array(array_distinct(kinds)) AS replaced_kinds)",
        matches=f"regexp_extract_all(coalesce(text, ''), {candidate_pattern}, 0)",
        found=f"transform(matches, value -> {case_expr})",
        kinds="filter(found.kind, kind -> kind IS NOT NULL)",
    )


def _build_cipher(key: str, kind: str, inverse: bool) -> FeistelCipher:
    derived_key = sha256(f"{kind}|{key}".encode()).hexdigest()

    def keyed_hash(arguments: str) -> str:
        digest = f"sha2(concat_ws('|', '{derived_key}', {arguments}), 256)"
        return f"bigint(conv(left({digest}, 15), 16, 10))"

    return FeistelCipher(keyed_hash, inverse)


def _build_pii_formats() -> list[_PiiFormat]:
    """Return the PII formats in priority order; the first that matches and validates is used."""
    return [
        _PiiFormat(
            "email",
            rf"[{_SYMBOLS}][{_SYMBOLS}._%+-]{{0,63}}+@[{_SYMBOLS}.-]{{1,250}}\.[A-Za-z]{{2,24}}",
            partial(_permute_substring, before="", after=r"\.[A-Za-z]+"),
        ),
        _PiiFormat(
            "secret",
            rf"{_SECRET_LABEL}[\w+/=-]{{16,}}+",
            partial(_permute_substring, before=_SECRET_LABEL, after=""),
        ),
        _PiiFormat(
            "card",
            r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![A-Za-z])",
            _permute_card_number,
            is_valid=f"{_luhn_sum('value')} % 10 = 0",
        ),
        _PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){1,6} [A-Z\d]{3}\d(?: \d{1,3})?)",
            _permute_iban,
            is_valid=f"{_iban_remainder('value')} = 1",
        ),
        _PiiFormat(
            "phone",
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
            partial(_permute_substring, before=r"(?:\+\d)?", after=""),
        ),
        _PiiFormat(
            "ssn",
            r"\d{3}-\d\d-\d{4}",
            _permute_ssn,
            is_valid="value NOT RLIKE '^(000|666|9)|-00-|-0000'",
        ),
        _PiiFormat(
            "ipv4",
            rf"{_OCTET}(?:\.{_OCTET}){{3}}",
            _permute_ipv4_address,
            is_valid="forall(split(value, '[.]'), octet -> int(octet) <= 255)",
        ),
        *(
            _PiiFormat(
                "date",
                pattern,
                partial(_permute_date, layout=layout),
                f"{_day(layout)} IS NOT NULL",
            )
            for layout, pattern in _DATE_LAYOUTS.items()
        ),
    ]


def _permute_alphanumerics(cipher: FeistelCipher, text_expr: str) -> str:
    """Permute letters and digits. Separators stay in place and do not affect the permutation."""
    symbol_pattern = literal(f"[{_SYMBOLS}]")
    alphabets = (
        map(chr, range(ord(first), ord(last) + 1)) for first, _, last in _ALPHABETS
    )
    alphabet_array = (
        f"array({', '.join(literal(''.join(alphabet)) for alphabet in alphabets)})"
    )
    ranks = "zip_with(alphabets, symbols, (alphabet, symbol) -> instr(alphabet, symbol) - 1)"
    permuted_symbols = (
        "zip_with(alphabets, ranks, (alphabet, rank) -> substr(alphabet, rank + 1, 1))"
    )
    return let(
        _interleave(f"split({text_expr}, {symbol_pattern})", permuted_symbols),
        symbols=f"regexp_extract_all({text_expr}, {symbol_pattern}, 0)",
        alphabets=f"transform(symbols, symbol -> filter({alphabet_array}, its -> contains(its, symbol))[0])",
        radices="transform(alphabets, alphabet -> length(alphabet))",
        ranks=cipher.digits(ranks, "radices"),
    )


def _permute_substring(cipher: FeistelCipher, before: str, after: str) -> str:
    pattern = literal(f"^({before})(.*)({after})$")
    prefix, middle, suffix = (
        f"regexp_extract(value, {pattern}, {group})" for group in (1, 2, 3)
    )
    return f"concat({prefix}, {_permute_alphanumerics(cipher, middle)}, {suffix})"


def _permute_card_number(cipher: FeistelCipher) -> str:
    """Permute a card number, keeping the leading network digit and recomputing the check digit."""
    account = _permute_alphanumerics(cipher, "substr(value, 2, length(value) - 2)")
    check_digit = f"pmod(-{_luhn_sum('concat(body, 0)')}, 10)"
    return let(
        f"concat(body, {check_digit})", body=f"concat(left(value, 1), {account})"
    )


def _luhn_sum(number_expr: str) -> str:
    digits = (
        f"reverse(CAST(regexp_extract_all({number_expr}, '[0-9]', 0) AS ARRAY<INT>))"
    )
    weighted_digits = f"transform({digits}, (d, place) -> if(place % 2 = 0, d, 2 * d - if(d > 4, 9, 0)))"
    return f"aggregate({weighted_digits}, 0, (total, d) -> total + d)"


def _permute_iban(cipher: FeistelCipher) -> str:
    checksum_input = "concat(left(value, 2), '00', account)"
    check_digits = f"lpad(string(98 - {_iban_remainder(checksum_input)}), 2, '0')"
    account = _permute_alphanumerics(cipher, "substr(value, 5)")
    return let(f"concat(left(value, 2), {check_digits}, account)", account=account)


def _iban_remainder(iban_expr: str) -> str:
    symbols = f"regexp_extract_all(concat(substr({iban_expr}, 5), left({iban_expr}, 4)), '[A-Z0-9]', 0)"
    return f"aggregate({symbols}, 0, (rest, next) -> int(concat(rest, conv(next, 36, 10))) % 97)"


def _permute_ssn(cipher: FeistelCipher) -> str:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    ranks = "array(old[0] - if(old[0] > 666, 2, 1), old[1] - 1, old[2] - 1)"
    return let(
        "format_string('%03d-%02d-%04d', new[0] + if(new[0] < 665, 1, 2), new[1] + 1, new[2] + 1)",
        old="CAST(split(value, '-') AS ARRAY<INT>)",
        new=cipher.digits(ranks, "array(898, 99, 9999)"),
    )


def _permute_ipv4_address(cipher: FeistelCipher) -> str:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    ranks = "zip_with(octets, lowest, (octet, low) -> int(octet) - low)"
    return let(
        "array_join(zip_with(ranks, lowest, (rank, low) -> string(rank + low)), '.')",
        octets="split(value, '[.]')",
        lowest="transform(octets, octet -> element_at(array(0, 10, 100), length(octet)))",
        radices="transform(octets, octet -> element_at(array(10, 90, 156), length(octet)))",
        ranks=cipher.digits(ranks, "radices"),
    )


def _permute_date(cipher: FeistelCipher, layout: str) -> str:
    start_date = literal(_FIRST_DAY)
    num_days = (_END_DAY - _FIRST_DAY).days
    permuted_offset = cipher.number(
        f"datediff({_day(layout)}, {start_date})", str(num_days)
    )
    return f"date_format(date_add({start_date}, int({permuted_offset})), '{layout}')"


def _day(layout: str) -> str:
    return f"try_to_date(value, '{layout}')"


def _interleave(outer: str, inner: str) -> str:
    """Build SQL that interleaves two arrays into one string. ``inner`` is one element shorter."""
    return f"array_join(zip_with({outer}, {inner}, (gap, part) -> concat(gap, nvl(part, ''))), '')"
