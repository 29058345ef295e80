"""Find base spans, which are always treated as PII, and candidate spans to classify. All searches take linear time."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "bank_account", "secret", "name", "address")

_CONTEXT_CHARACTERS = 40

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches every text that contains a base span.
_BASE_PREFILTER_PATTERN = r"@|[0-9]\.[0-9]+\.[0-9]|[0-9][ ().0-9-]{6,}[0-9]"


class Span(NamedTuple):
    """A range of code points from ``start`` to ``end`` (exclusive). Base spans have a score of 1."""

    kind: str
    start: int
    end: int
    is_base: bool = True
    score: float = 1.0


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_ip_address(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first, then scan backwards for the local part, to avoid work on words without an @."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start() + 1


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, for each base kind in order."""
    cards = (
        (match, extract_digits(match[0]))
        for match in _CARD_PATTERN.finditer(text)
        if len(match[0]) >= 16
    )
    return [
        *_find_emails(text),
        *(
            Span("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if is_ip_address(match[0])
        ),
        *(
            Span("card", *match.span())
            for match, digits in cards
            if 16 <= len(digits) <= 19 and passes_luhn(digits)
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 8 <= len(extract_digits(match[0])) <= 15
        ),
    ]


class _CandidateRule(NamedTuple):
    """Group 1 of ``pattern`` captures a candidate. ``hint`` is a cheap, vectorised prefilter for texts that may match."""

    kind: str
    hint: str
    pattern: str


_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,24}"

_CANDIDATE_RULES = (
    _CandidateRule(
        "email", "@", r"(?<![\w.%+-])([\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8})"
    ),
    _CandidateRule(
        "email",
        r"(?i)[ \[(]dot[ \])]",
        r"(?i)(?<![\w.])([\w.]{1,64}(?: at | ?[\[(]at[\])] ?)[\w-]{1,63}(?:(?: dot | ?[\[(]dot[\])] ?)\w{2,63}){1,4})",
    ),
    _CandidateRule(
        "ip", r"[0-9]\.[0-9]+\.[0-9]", r"(?<![\w.])([0-9]{1,3}(?:\.[0-9]{1,3}){3})\b"
    ),
    _CandidateRule(
        "card",
        r"[0-9][0-9 -]{12}",
        r"\b([0-9]{13,19}|[0-9]{4}([ -])[0-9]{4,6}\2[0-9]{4,5}(?:\2[0-9]{4})?)\b",
    ),
    _CandidateRule(
        "phone",
        r"[0-9][0-9 ()./-]{7}",
        r"(?<![\w.+-])((?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
        r"|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4})\b",
    ),
    _CandidateRule(
        "national_id",
        r"[0-9][0-9 -]{8}",
        r"(?<![\w.-])([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})\b(?!-)",
    ),
    _CandidateRule(
        "bank_account",
        r"[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    ),
    _CandidateRule(
        "secret",
        r"[A-Za-z][0-9]|[0-9][A-Za-z]",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])([A-Za-z0-9_-]{16,200}+)\b",
    ),
    _CandidateRule("secret", r"[A-Z]{20}", r"\b([A-Z]{20})\b"),
    _CandidateRule(
        "secret",
        r"[=:] ?[^\s]{6}",
        r"""(?<=\w["']? ?)[=:] ?["']?([^\s"',;]{6,200})(?<!\.)""",
    ),
    _CandidateRule(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        rf"\b(?=({_CAPITALISED_WORD_PATTERN} {_CAPITALISED_WORD_PATTERN})\b)",
    ),
    _CandidateRule(
        "name",
        r"(Mrs?|Ms|Mme|Dr|Prof)\.? ",
        rf"\b(?:Mrs?|Ms|Mme|Dr|Prof)\.? ({_CAPITALISED_WORD_PATTERN})\b(?! \p{{Lu}})",
    ),
    _CandidateRule(
        "address",
        r"[0-9] \p{Lu}\p{Ll}+ \p{Lu}",
        rf"(?<![\w.-])([0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}})\b",
    ),
)


def _find_candidates(
    text: str, matchers: list[tuple[str, Callable]]
) -> list[Candidate]:
    unique_spans = dict.fromkeys(
        (kind, *match.span(1)) for kind, matcher in matchers for match in matcher(text)
    )
    context_size = _CONTEXT_CHARACTERS
    return [
        Candidate(
            kind,
            start,
            end,
            text[start:end],
            text[max(0, start - context_size) : start],
            text[end : end + context_size],
        )
        for kind, start, end in unique_spans
    ]


def search_texts(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield (row index, text, candidates) for each text that may contain a base span or a candidate."""
    prefilters = {_BASE_PREFILTER_PATTERN, *(rule.hint for rule in _CANDIDATE_RULES)}
    combined_prefilter = "|".join(
        f"(?:{prefilter})" for prefilter in sorted(prefilters)
    )
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, combined_prefilter).fill_null(False)
    )
    texts = texts.take(rows)
    masks = {
        prefilter: pc.match_substring_regex(texts, prefilter).to_pylist()
        for prefilter in prefilters - {_BASE_PREFILTER_PATTERN}
    }
    matchers = [
        (kind, regex.compile(pattern).finditer, masks[prefilter])
        for kind, prefilter, pattern in _CANDIDATE_RULES
    ]
    for index, (row, text) in enumerate(zip(rows.tolist(), texts.to_pylist())):
        yield row, text, _find_candidates(
            text, [(kind, matcher) for kind, matcher, mask in matchers if mask[index]]
        )
