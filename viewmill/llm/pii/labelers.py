"""Labeling functions that vote on a candidate: 1 for PII, -1 for non-PII, 0 to abstain. Votes may be noisy."""

import re
from collections.abc import Callable

from viewmill.llm.pii.spans import Candidate, extract_digits, is_ip_address, passes_luhn

Labeler = Callable[[Candidate], int]

# Standard formats by PII kind.
_PII_FORMAT_PATTERNS = {
    "email": re.compile(r"(?i)[\w.%+-]+(?:@| ?[\[(]at[\])] ?).+[a-z]{2}"),
    "phone": re.compile(
        r"\+.*|(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}"
    ),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}

# Dates, times, decimal numbers, UUIDs, URLs, and file or page slugs.
_NON_PII_FORMAT_PATTERN = re.compile(
    r"(?:[0-9]{1,2}|[0-9]{4})([./-])[0-9]{1,2}\1[0-9]{1,4}|[0-9]{1,2}:[0-9]{2}.*|[0-9]+\.[0-9]+"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?:https?:)?//.*|[a-z]+(?:[_-](?:[a-z]+|[0-9]+)){2,}"
)

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elena elizabeth emily
    emma francisco george hans isabel jacques james jane javier jean jennifer jessica john jorge josé joseph juan
    julia karen klaus laura linda lisa louis lucas luis manuel maria marie maría mary matthew michael michel monika
    nathalie nicolas olivia pablo patricia paul peter petra philippe pierre richard robert sabine sarah sofia sophie
    stefan susan thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown chen clark davis dubois dupont durand fernández fischer garcia garcía gonzález
    harris hernández hoffmann jackson johnson jones kim laurent lee lefebvre leroy lewis lopez lópez martin martinez
    martínez meyer miller moore moreau müller nguyen patel petit pérez robinson rodriguez rodríguez schmidt schneider
    schulz singh smith sánchez taylor thompson wagner walker wang weber white williams wilson""".split()
)

# Street name suffixes.
STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)

# Words indicating that a capitalised phrase is not a person's name.
NON_PERSON_WORDS = frozenset(
    """agency association bank city college commons company corporation council county dear department dr foundation
    frau general group hello herr hospital hotel inc institute lake licence license ltd madame ministry mme monsieur
    mr mrs ms museum national new north park press prof project public republic river school señor señora society
    software south states the this union united university version""".split()
)

# Prefixes and suffixes of well-known issuers: card networks, access keys and top-level domains.
_ISSUER_PATTERNS = {
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[0457]|6011|62|65)"),
    "secret": re.compile(
        r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abp]-)"
    ),
    "email": re.compile(r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$"),
}

# Keywords that typically precede each kind of PII.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reach|courriel|correo",
    "ip": "ip|host|client|address|login|logged",
    "card": "card|visa|mastercard|amex|carte|kreditkarte|tarjeta",
    "phone": "tel|phone|telephone|call|mobile|cell|fax|téléphone|telefon|handy|teléfono|móvil",
    "national_id": "ssn|social security|passport|tax id",
    "bank_account": "iban|account|konto|compte|cuenta",
    "secret": "password|passwd|pwd|passphrase|token|secret|(?:api|access|private)[ _-]?key|bearer|passwort|contraseña",
    "address": "address|lives|live|living|resides|ship|deliver|adresse|dirección",
}
_PII_CONTEXT_PATTERNS = {
    kind: re.compile(
        rf"(?i)(?<![^\W_])(?:{keywords})(?:\W+(?:is|me|us|at|on|to|no|number|from|in)){{0,3}}\W{{0,4}}$"
    )
    for kind, keywords in _CONTEXT_KEYWORDS.items()
} | {
    "name": re.compile(
        r"(?i)\b(?:mrs?|ms|mme|dr|prof|dear|herr|frau|monsieur|madame|señora?|name(?: is)?)[.:]? $"
    )
}

# Keywords that typically precede a non-personal number or identifier.
_NON_PII_CONTEXT_PATTERN = re.compile(
    r"(?i)\b(?:version|v|release|build|section|chapter|page|isbn|issn|doi|order|invoice|item|serial|sku|commit|sha\d*"
    r"|md5|checksum|hash)(?:\W+(?:is|no|number|id))?\W{0,3}$"
)
_SENTENCE_END_PATTERN = re.compile(r"(?:^|\n|\w{5}[.!?] )\s*$")
_UNIT_SUFFIX_PATTERN = re.compile(
    r"(?i) ?(?:%|€|(?:bytes|[kmgt]b|km|kg|ms|seconds|usd|eur|dollars|euros|people|times)\b)"
)


def _passes_mod_97(account: str) -> bool:
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


_VALIDATORS = {
    "card": lambda value: passes_luhn(extract_digits(value)),
    "ip": is_ip_address,
    "bank_account": _passes_mod_97,
}


def usual_form(candidate: Candidate) -> int:
    return int(
        candidate.kind in _PII_FORMAT_PATTERNS
        and bool(_PII_FORMAT_PATTERNS[candidate.kind].fullmatch(candidate.value))
    )


def harmless_form(candidate: Candidate) -> int:
    return -bool(_NON_PII_FORMAT_PATTERN.fullmatch(candidate.value))


def check_digits(candidate: Candidate) -> int:
    if candidate.kind not in _VALIDATORS:
        return 0
    return 1 if _VALIDATORS[candidate.kind](candidate.value) else -1


def known_person_or_street(candidate: Candidate) -> int:
    words = candidate.value.lower().split()
    if candidate.kind == "name":
        return int(
            words[-1] in SURNAMES and (len(words) == 1 or words[0] in GIVEN_NAMES)
        )
    return int(candidate.kind == "address" and not STREET_TYPES.isdisjoint(words[2:]))


def known_issuer(candidate: Candidate) -> int:
    """Vote PII for known issuers. For cards, only vote against unknown ones, as a third of all numbers match a prefix."""
    is_known = candidate.kind in _ISSUER_PATTERNS and bool(
        _ISSUER_PATTERNS[candidate.kind].search(candidate.value)
    )
    return is_known - (candidate.kind == "card")


def impersonal_word(candidate: Candidate) -> int:
    words = set(candidate.value.lower().split())
    return -(
        candidate.kind == "name"
        and bool(words & NON_PERSON_WORDS or words & STREET_TYPES)
    )


def cue_before(candidate: Candidate) -> int:
    return int(bool(_PII_CONTEXT_PATTERNS[candidate.kind].search(candidate.before)))


def harmless_context(candidate: Candidate) -> int:
    """Vote non-PII if the context suggests a non-personal identifier, a quantity or sentence-initial capitalisation."""
    if candidate.kind == "name":
        is_given_name = candidate.value.lower().split()[0] in GIVEN_NAMES
        return -(
            not is_given_name and bool(_SENTENCE_END_PATTERN.search(candidate.before))
        )
    return -bool(
        _NON_PII_CONTEXT_PATTERN.search(candidate.before)
        or _UNIT_SUFFIX_PATTERN.match(candidate.after)
    )


REGEX_LABELERS = (usual_form, harmless_form, check_digits)
GAZETTEER_LABELERS = (known_person_or_street, known_issuer, impersonal_word)
CONTEXT_LABELERS = (cue_before, harmless_context)

LABELERS: tuple[Labeler, ...] = (
    *REGEX_LABELERS,
    *GAZETTEER_LABELERS,
    *CONTEXT_LABELERS,
)
