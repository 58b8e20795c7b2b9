"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass over each text finds the anchors: at-signs, digits, URL schemes and keywords.
Parsers run only at those anchors, expanding left and right to find the match boundaries and validating the result.

| Kind | Anchor | Pattern | Validation |
|---|---|---|---|
| email | ``@`` | local part and a dotted domain | |
| ip | dot and digit | four dot-separated octets | each at most 255 |
| card | digit | digits with single spaces or hyphens | 16 to 19 digits, Luhn checksum |
| phone | plus and digit | digits, spaces and ``().-`` | 8 to 15 digits |
| url | scheme | up to whitespace, excluding trailing punctuation | has a host |
| handle | ``@`` after whitespace | a username | not followed by a domain |
| iban | keyword | country code, check digits, groups | at least 15 characters, mod-97 checksum |
| ssn | keyword | three, two and four digits | within an issued range |
| account | keyword | digits with single spaces or hyphens | 6 to 20 digits |
| secret | keyword in a name before ``=`` or ``:``, or ``Bearer`` | 8 or more token characters | letters and digits |
| login | ``://`` | ``user:password`` before an at-sign | |
| address | street type in English, German, French or Spanish | house number and capitalised words | |
| spelled_email | ``[at]`` or ``(at)`` | same as email, but dots may also be spelled out | |
| ipv6 | colon and hex digit | colon-separated hex groups | a valid address with at least three groups |
| mac | colon and hex digit | colon-separated hex groups | six pairs, not all decimal |

Matches of the same kind are leftmost and non-overlapping; a candidate that fails validation is discarded entirely.
Matches of different kinds may overlap.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from crystal_screen.llm.corpus import map_text_batches, select_texts

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_DIGITS = frozenset(string.digits)
_HEX_DIGITS = frozenset(string.hexdigits)
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_MAX_STREET_LENGTH = 80
_MIN_IBAN_LENGTH = 15

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4_REMAINING_OCTETS = re.compile(r"(?:\.[0-9]+){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_AFTER_SCHEME = re.compile(r"""[\w\[][^\s<>"']*[^\s<>"'.,;:!?)]""")
_USER_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]{2,29}(?![\w@(-]|\.\w)")
_KEYWORD_SEPARATOR = re.compile(
    r"(?: (?:number|no|nr|id)\b)?[ .:#=]{1,4}(?:is )?", re.IGNORECASE
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}\b")
_SECRET_VALUE = r"((?:[\w+/~-]\.?){7,}[\w+/~-]=*)"
# A keyword may be part of a longer identifier, such as secret_access_key or secretKey, but not of a longer word.
_IDENTIFIER_SUFFIX = r"(?:(?:[_-]|[A-Z][a-z])[\w-]{1,40})?"
_ASSIGNED_SECRET = re.compile(
    rf"""{_IDENTIFIER_SUFFIX}["']? {{0,4}}[=:] {{0,4}}["']?{_SECRET_VALUE}""", re.ASCII
)
_BARE_SECRET = re.compile(_SECRET_VALUE, re.ASCII)
_USER_AND_PASSWORD = re.compile(r"""[^\s:/?#@<>"']*:[^\s/?#<>"']+(?=@[\w\[])""")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+", re.IGNORECASE | re.ASCII
)
_HEX_GROUPS = re.compile(
    r"(?<!\w)(?:[0-9A-Fa-f]+|:)(?:::?[0-9A-Fa-f]+\b)+(?:(?:\.[0-9]+){3})?"
)
_MAC_ADDRESS = re.compile(r"(?=.*[A-Fa-f])\w\w(?::\w\w){5}")

_HOUSE_NUMBER = r"[0-9]{1,5}[A-Za-z]?"
_CAPITALISED_WORD = r"[A-ZÀ-ÖØ-Þ][\w'-]*"
# French and Spanish street names may have these particles before any of their words.
_STREET_NAME = rf"(?: (?:(?:de|del|des|du|la|las|le|los) |[dl]['’]){{0,2}}{_CAPITALISED_WORD}){{1,4}}"
_HOUSE_NUMBER_AND_STREET = re.compile(
    rf"\b{_HOUSE_NUMBER}(?: {_CAPITALISED_WORD}){{1,4}}\Z"
)
_HOUSE_NUMBER_BEFORE = re.compile(rf"\b{_HOUSE_NUMBER}(?: bis| ter)?,?\Z")
_HOUSE_NUMBER_AFTER = re.compile(rf" {_HOUSE_NUMBER}\b")
_STREET_NAME_BEFORE = re.compile(rf"\b{_CAPITALISED_WORD}(?:\w\wer )?\Z")
_STREET_NAME_AFTER = re.compile(_STREET_NAME)
_STREET_AND_HOUSE_NUMBER = re.compile(rf"{_STREET_NAME},? {_HOUSE_NUMBER}\b")


class _Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


def _find_run_start(
    text: str, position: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _match_after_keyword(pattern: re.Pattern, text: str, end: int) -> re.Match | None:
    return (separator := _KEYWORD_SEPARATOR.match(text, end)) and pattern.match(
        text, separator.end()
    )


def _is_valid_iban(groups: list[str]) -> bool:
    iban = "".join(groups)
    numeric_iban = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return len(iban) >= _MIN_IBAN_LENGTH and int(numeric_iban) % 97 == 1


def _match_street_before(
    pattern: re.Pattern, text: str, start: int, floor: int
) -> re.Match | None:
    return pattern.search(text, max(floor, start - _MAX_STREET_LENGTH), start)


def _match_hex_groups(text: str, start: int, floor: int) -> re.Match | None:
    return _HEX_GROUPS.match(text, _find_run_start(text, start, floor, _HEX_DIGITS))


def _parse_email(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    local_start = _find_run_start(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end) if local_start < start else None
    return domain and _Candidate(local_start, domain.end())


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    ip_start = _find_run_start(text, start, floor, _DIGITS)
    if ip_start == start or not (match := _IPV4_REMAINING_OCTETS.match(text, start)):
        return None
    octets = [octet.lstrip("0") for octet in text[ip_start : match.end()].split(".")]
    return _Candidate(
        ip_start,
        match.end(),
        all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    if not (match := _GROUPED_DIGITS.match(text, start)):
        return None
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return _Candidate(*match.span(), 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    match = _PHONE.match(text, start)
    return match and _Candidate(
        *match.span(), 8 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    match = _URL_AFTER_SCHEME.match(text, end)
    return match and _Candidate(start, match.end())


def _parse_handle(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    username = (
        _USER_NAME.match(text, end) if start == 0 or text[start - 1].isspace() else None
    )
    return username and _Candidate(start, username.end())


def _parse_iban(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    if not (match := _match_after_keyword(_IBAN, text, end)):
        return None
    # A short uppercase word after the IBAN, such as BIC, can be matched as an extra group.
    groups = match[0].split()
    while not _is_valid_iban(groups) and groups[-1].isalpha():
        groups.pop()
    return _Candidate(
        match.start(), match.start() + len(" ".join(groups)), _is_valid_iban(groups)
    )


def _parse_ssn(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    match = _match_after_keyword(_SSN, text, end)
    return match and _Candidate(*match.span())


def _parse_account(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    match = _match_after_keyword(_GROUPED_DIGITS, text, end)
    return match and _Candidate(
        *match.span(), 6 <= len(_extract_digits(match[0])) <= 20
    )


def _to_secret_candidate(match: re.Match | None) -> _Candidate | None:
    return match and _Candidate(
        *match.span(1),
        any(map(str.isalpha, match[1])) and any(map(str.isdigit, match[1])),
    )


def _parse_assigned_secret(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    return _to_secret_candidate(_ASSIGNED_SECRET.match(text, end))


def _parse_bare_secret(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    return _to_secret_candidate(_BARE_SECRET.match(text, end))


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    credentials = _USER_AND_PASSWORD.match(text, end)
    return credentials and _Candidate(*credentials.span())


def _parse_english_address(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    if text[end : end + 1].isalnum():
        return None
    street = _match_street_before(_HOUSE_NUMBER_AND_STREET, text, start, floor)
    return street and _Candidate(street.start(), end)


def _parse_german_address(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    house_number = _HOUSE_NUMBER_AFTER.match(text, end)
    street_name = house_number and _match_street_before(
        _STREET_NAME_BEFORE, text, start, floor
    )
    return street_name and _Candidate(street_name.start(), house_number.end())


def _parse_french_address(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    street_name = _STREET_NAME_AFTER.match(text, end)
    house_number = street_name and _match_street_before(
        _HOUSE_NUMBER_BEFORE, text, start, floor
    )
    return house_number and _Candidate(house_number.start(), street_name.end())


def _parse_spanish_address(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    match = _STREET_AND_HOUSE_NUMBER.match(text, end)
    return match and _Candidate(start, match.end())


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    local_end = start - text.endswith(" ", floor, start)
    local_start = _find_run_start(text, local_end, floor, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end) if local_start < local_end else None
    return domain and _Candidate(local_start, domain.end())


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    if not (match := _match_hex_groups(text, start, floor)):
        return None
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return _Candidate(*match.span(), False)
    return _Candidate(*match.span(), sum(map(bool, match[0].split(":"))) >= 3)


def _parse_mac(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    match = _match_hex_groups(text, start, floor)
    return match and _Candidate(*match.span(), bool(_MAC_ADDRESS.fullmatch(match[0])))


_COLON_ANCHORS = [f":{next_char}" for next_char in "0123456789abcdef:"]
_SECRET_KEYWORDS = ["password", "passwd", "secret", "token"]
_SECRET_KEYWORDS += [
    f"{prefix}{sep}key"
    for prefix in ("api", "access", "private")
    for sep in ("", "_", "-")
]
_ENGLISH_STREET_TYPES = (
    "street st avenue ave road rd boulevard blvd lane ln drive dr square sq".split()
)
# These are suffixes of compound words. All other anchors that start with a letter must be at the start of a word.
_GERMAN_STREET_TYPES = ["straße", "strasse", "str.", "gasse", "allee"]

# Entries are (PII kind, parser, lowercase anchors). Each parser receives the text, the anchor's start and end
# offsets, and a lower bound (floor), which is the end offset of the previous candidate of the same kind.
_PARSERS: list[
    tuple[str, Callable[[str, int, int, int], _Candidate | None], list[str]]
] = [
    ("email", _parse_email, ["@"]),
    ("ip", _parse_ipv4, [f".{digit}" for digit in string.digits]),
    ("card", _parse_card, list(string.digits)),
    ("phone", _parse_phone, [f"+{digit}" for digit in string.digits]),
    ("url", _parse_url, ["http://", "https://", "ftp://", "sftp://", "ssh://"]),
    ("handle", _parse_handle, ["@"]),
    ("iban", _parse_iban, ["iban", "account", "konto", "compte", "cuenta"]),
    ("ssn", _parse_ssn, ["ssn", "social security"]),
    ("account", _parse_account, ["account", "acct", "konto", "compte", "cuenta"]),
    ("secret", _parse_assigned_secret, _SECRET_KEYWORDS),
    ("secret", _parse_bare_secret, ["bearer "]),
    ("login", _parse_url_credentials, ["://"]),
    (
        "address",
        _parse_english_address,
        [f" {street_type}" for street_type in _ENGLISH_STREET_TYPES],
    ),
    ("address", _parse_german_address, _GERMAN_STREET_TYPES),
    (
        "address",
        _parse_french_address,
        [" rue", " avenue", " boulevard", " chemin", " impasse", " quai"],
    ),
    ("address", _parse_spanish_address, ["calle", "avenida", "paseo", "plaza"]),
    ("spelled_email", _parse_obfuscated_email, ["[at]", "(at)"]),
    ("ipv6", _parse_ipv6, _COLON_ANCHORS),
    ("mac", _parse_mac, _COLON_ANCHORS),
]
PII_KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _PARSERS))


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for _, _, anchors in _PARSERS for anchor in anchors}:
        parsers = [
            (kind, parse) for kind, parse, anchors in _PARSERS if anchor in anchors
        ]
        needs_word_boundary = anchor[0].isalpha() and anchor not in _GERMAN_STREET_TYPES
        automaton.add_word(anchor, (len(anchor), needs_word_boundary, parsers))
    automaton.make_automaton()
    return automaton


def scan(texts: pa.Array) -> Iterator[tuple[str | None, list[tuple[str, int, int]]]]:
    """Yield each text in the batch with its PII spans as ``(kind, start, end)`` tuples."""
    automaton = _build_automaton()
    for text_scalar, lowercase_scalar in zip(
        texts, pc.ascii_lower(texts).fill_null("")
    ):
        text, floors, spans_by_kind = (
            text_scalar.as_py(),
            defaultdict(int),
            defaultdict(list),
        )
        for last_index, (length, needs_word_boundary, parsers) in automaton.iter(
            lowercase_scalar.as_py()
        ):
            start = last_index + 1 - length
            if needs_word_boundary and text[start - 1 : start].isalpha():
                continue
            for kind, parse in parsers:
                if start >= floors[kind] and (
                    candidate := parse(text, start, last_index + 1, floors[kind])
                ):
                    floors[kind] = candidate.end
                    if candidate.is_valid:
                        spans_by_kind[kind].append(
                            (kind, candidate.start, candidate.end)
                        )
        yield text, [span for kind in PII_KINDS for span in spans_by_kind[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` of every row, including rows with a null or duplicate ID.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Spans are sorted by
    kind in ``PII_KINDS`` order, then by start, so there are no ties. Null and empty texts have no spans. Very long
    texts are scanned in full, in linear time. Other columns are ignored regardless of their names, and empty input
    produces an empty result.
    """

    def find_spans(batch: pa.RecordBatch) -> dict:
        spans = [spans for _, spans in scan(batch["text"])]
        return {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}

    schema = "doc_id bigint, spans array<struct<kind string, start bigint, end bigint>>"
    return map_text_batches(select_texts(docs), find_spans, schema)


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans share one placeholder, named after the earliest span (the longest in case of a tie). Null texts
    stay null. All rows are preserved, as are all other columns regardless of their names.
    """

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _mask_spans(text, spans) if spans else text
                for text, spans in scan(texts)
            ),
            pa.string(),
        )

    return docs.withColumn("text", mask(make_valid_utf8("text")))
