"""Detect and mask personal data (PII).

A regular expression finds a candidate span, a validator such as a checksum confirms it, and nearby
words raise or lower its score. Formats that often match ordinary numbers start below the
threshold, so they are reported only with supporting context.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.columns import read_documents
from shelfwork.llm.spans import span_summary

_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CONTEXT_BONUS, _CONTEXT_PENALTY = 0.35, 0.2
# Context words suggesting that a number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = frozenset(
    {"build", "invoice", "isbn", "order", "serial", "sku", "version"}
)
_LETTERS = re.compile(r"[^\W\d_]+")


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Validate the Luhn checksum used by payment card numbers."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the mod-97 checksum used by IBANs (ISO 7064)."""
    return (
        int("".join(str(int(symbol, 36)) for symbol in account[4:] + account[:4])) % 97
        == 1
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    account = value.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod_97(account)


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(value: str) -> bool:
    digits = _extract_digits(value)
    return (3 * sum(digits[0::3]) + 7 * sum(digits[1::3]) + sum(digits[2::3])) % 10 == 0


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of personal data.

    Matches of `pattern` that pass `validate` get the base `score`, plus a bonus if one of the
    space-separated `context` words is nearby. `clue` is a short prefilter pattern that every match
    contains; texts without it are skipped in bulk. If `pattern` starts with an unbounded run, `run`
    is its character class: no search starts inside such a run, which keeps matching linear in its
    length. With `may_overrun`, an invalid match is retried with its trailing groups removed.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    context: str
    validate: Callable[[str], bool] = bool
    run: str | None = None
    may_overrun: bool = False

    def find(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield the kind, start, end and score of each leftmost match that passes validation."""
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            value, start = match[0], match.start()
            while value and not self.validate(value):
                value = value.rpartition(" ")[0] if self.may_overrun else ""
            position = start + len(value or match[0])
            if value:
                yield self.kind, start, position, self._score(text, start, position)

    def _score(self, text: str, start: int, end: int) -> float:
        before = text[max(start - _CONTEXT_BEFORE, 0) : start]
        after = text[end : end + _CONTEXT_AFTER]
        nearby_words = set(_LETTERS.findall(f"{before} {after}".lower()))
        bonus = _CONTEXT_BONUS if nearby_words.intersection(self.context.split()) else 0
        penalty = _CONTEXT_PENALTY if nearby_words & _NON_PII_CONTEXT_WORDS else 0
        return round(min(self.score + bonus - penalty, 1.0), 2)


_CARD_CONTEXT_WORDS = "amex card credit cvv debit expires mastercard visa"
_PHONE_CONTEXT_WORDS = "call cell fax mobile phone tel telephone"
_IP_CONTEXT_WORDS = "address client host ip ipv login server"

# These recognizers score high enough to be reported in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        clue="@",
        score=0.9,
        context="contact email mail mailto write",
        run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        clue=r"\.[0-9]+\.[0-9]",
        score=0.7,
        context=_IP_CONTEXT_WORDS,
        validate=_is_ipv4,
        run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue="[0-9][0-9 -]{13}",
        score=0.8,
        context=_CARD_CONTEXT_WORDS,
        validate=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        validate=_is_phone,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        clue="[A-Z]{2}[0-9]{2}",
        score=0.8,
        context="account bank iban transfer",
        validate=_is_iban,
        may_overrun=True,
    ),
    # A card number followed by its expiry date or security code, so the full run fails validation.
    Recognizer(
        "card_in_run",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?=[ -][0-9])",
        clue="[0-9][0-9 -]{17}",
        score=0.4,
        context=_CARD_CONTEXT_WORDS,
        validate=_is_card,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        clue=":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        context=_IP_CONTEXT_WORDS,
        validate=_is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="-[0-9]{2}-[0-9]{4}",
        score=0.5,
        context="security social ssn taxpayer",
        validate=_is_social_security_number,
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        clue="[0-9]{9}",
        score=0.3,
        context="aba bank routing wire",
        validate=_is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        clue="[0-9]{3}[ .-][0-9]{4}",
        score=0.4,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` of each PII match in the full text.

    Spans are ordered by start, then by recognizer, and spans of different kinds may overlap. Null
    and empty texts have none. Rows are scanned independently without a shuffle, and all are
    preserved, including duplicates. An existing `spans` column is overwritten, and empty input
    produces empty output.
    """

    @F.arrow_udf(_SPANS_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for recognizer in recognizers:
            passes_prefilter = pc.match_substring_regex(texts, recognizer.clue)
            for row in pc.indices_nonzero(passes_prefilter).to_pylist():
                spans = recognizer.find(texts[row].as_py())
                spans_by_row[row].extend(span for span in spans if span[3] >= min_score)
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn("spans", scan_batch(F.make_valid_utf8("text")))


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += text[position : span["start"]], f"[{span['kind'].upper()}]"
        position = max(position, span["end"])
    return "".join(parts) + text[position:]


def mask_spans(scanned_docs: DataFrame) -> DataFrame:
    """Replace each of the sorted `spans` in `text` with a placeholder for its kind, e.g. `[EMAIL]`.

    Overlapping spans merge into one placeholder. Null texts and texts without spans are unchanged.
    """

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [text and _mask_text(text, row_spans) for text, row_spans in rows],
            pa.string(),
        )

    text_to_mask = F.when(F.size("spans") > 0, F.make_valid_utf8("text"))
    return scanned_docs.withColumn(
        "text", F.coalesce(mask_batch(text_to_mask, "spans"), "text")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data spans in each document."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    scanned_docs = find_personal_data(read_documents(spark, data_dir))
    return scanned_docs.select("doc_id", *span_summary(F.col("spans"), base_kinds))
