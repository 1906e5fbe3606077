"""Weak labeling functions for PII. Each returns 1 for PII, -1 for non-PII, or 0 to abstain."""

import ipaddress
import re

from tasktally.llm.pii_candidates import BASE_KINDS, Span

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4
_WORD = re.compile(r"[^\W\d_]+")

# Strict PII formats: social security numbers, North American phone numbers, keys, hashes, etc.
_PII_PATTERNS = {
    "number": r"\d{3}-\d{2}-\d{4}|(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d([ .]\d\d){4}",
    "secret": r"[A-Z0-9]{20}|(?=\D*\d)(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z]).{20,}",
    "spelled_email": r".*[\[(](?i:dot)[\])].*",
}
# Common false positives: dates, years, decimals, amounts, UUIDs and identifiers.
_NON_PII_PATTERNS = {
    "number": r"\d{4}-\d\d-\d\d.*|(\d\d?[.-]){2}\d{4}|([12]\d{3}[ -]+)+[12]\d{3}|\d+\.\d+|.*000",
    "secret": r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|_*[A-Za-z]+([_-]+[A-Za-z]+\d{0,2})+_*",
    "address": r"(19|20)\d\d .*",
}

# Common prefixes of credentials, card numbers, international phone numbers and IBANs.
_KNOWN_PREFIXES = {
    "secret": (
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "glpat-",
        "sk_live_",
        "xoxb-",
        "xoxp-",
    ),
    "card": ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65"),
    "phone": (
        "+1",
        "+33",
        "+34",
        "+39",
        "+44",
        "+49",
        "+52",
        "+55",
        "+61",
        "+81",
        "+86",
        "+91",
    ),
    "iban": (
        "AT",
        "BE",
        "CH",
        "DE",
        "ES",
        "FR",
        "GB",
        "IE",
        "IT",
        "NL",
        "PL",
        "PT",
        "SE",
    ),
}
# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = frozenset(
    """alejandro alice ana andrea andreas anna anne antonio barbara camille carlos carmen charles
    claire daniel david elena elizabeth emily emma francisco françois hans isabel jacques james jane
    javier jean jennifer jessica john jorge josé joseph juan julia jürgen karen klaus laura linda
    lucía luis manuel maria marie maría mary matthew michael michel miguel monika nathalie nicolas
    olivia pablo patricia paul pedro peter philippe pierre richard robert sabine sarah sophie stefan
    susan thomas ursula william wolfgang""".split()
)
_STREET_TYPES = frozenset(
    "ave avenue blvd boulevard drive lane rd road st street terrace".split()
)
# Words indicating that a capitalised pair is a place, an organisation or a title.
_NON_NAME_WORDS = _STREET_TYPES | frozenset(
    """airport bank bridge center church city college company county east foundation general hotel
    institute island lake license museum national new north park public river saint san school
    south state states the united university version west""".split()
)
_MAIL_WORDS = frozenset(
    "com de edu es fr gmail hotmail net org outlook uk yahoo".split()
)
# Mailboxes that belong to a role rather than a person.
_ROLE_MAILBOXES = frozenset(
    "admin contact info noreply postmaster sales support webmaster".split()
)

# Context keywords that suggest each kind of PII, followed by keywords that suggest non-PII.
_MAIL_CUES = "contact correo courriel email mail reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_ACCOUNT_CUES = "account card carte compte cuenta iban karte konto tarjeta visa"
_HOST_CUES = "address client host ip login"
_CUES = {
    "email": _MAIL_CUES,
    "ip": _HOST_CUES,
    "card": _ACCOUNT_CUES,
    "phone": _PHONE_CUES,
    "spelled_email": _MAIL_CUES,
    "iban": _ACCOUNT_CUES,
    "ipv6": _HOST_CUES,
    "secret": "apikey auth bearer contraseña key passwd password passwort pwd secret token",
    "address": "address adresse deliver dirección home live lives ship",
    "number": f"{_PHONE_CUES} {_ACCOUNT_CUES} passport security ssn",
    "name": "dear dr frau herr madame mme monsieur mr mrs ms name patient prof señor señora sra",
}
_CUE_WORDS = {kind: frozenset(words.split()) for kind, words in _CUES.items()}
_NON_PII_CUES = frozenset(
    "build checksum commit doi invoice isbn md order sha sku total version".split()
)


def pattern_vote(text: str, span: Span) -> int:
    """Label a span using regex patterns, format validation or check digits."""
    span_text = text[span.start : span.end]
    if span.kind in BASE_KINDS:
        return 1
    if span.kind == "iban":
        compact = span_text.replace(" ", "")
        number = "".join(
            str(int(character, 36)) for character in compact[4:] + compact[:4]
        )
        return 1 if int(number) % 97 == 1 else -1
    if span.kind == "ipv6":
        try:
            ipaddress.IPv6Address(span_text)
        except ValueError:
            return -1
        return 1
    for patterns, vote in ((_NON_PII_PATTERNS, -1), (_PII_PATTERNS, 1)):
        if span.kind in patterns and re.fullmatch(patterns[span.kind], span_text):
            return vote
    return 0


def gazetteer_vote(text: str, span: Span) -> int:
    """Label a span using lookup lists of names, places and known prefixes."""
    span_text = text[span.start : span.end]
    words = _WORD.findall(span_text.lower()) or [""]
    if span.kind == "name":
        return (
            -1 if _NON_NAME_WORDS.intersection(words) else int(words[0] in _GIVEN_NAMES)
        )
    if span.kind == "address":
        return int(not _STREET_TYPES.isdisjoint(words[1:]))
    if span.kind in ("email", "spelled_email"):
        return -1 if words[0] in _ROLE_MAILBOXES else int(words[-1] in _MAIL_WORDS)
    return int(span_text.startswith(_KNOWN_PREFIXES.get(span.kind, ())))


def context_vote(text: str, span: Span) -> int:
    """Label a span using the nearest preceding context keyword."""
    for word in reversed(words_before(text, span)):
        if word in _CUE_WORDS[span.kind]:
            return 1
        if word in _NON_PII_CUES:
            return -1
    return 0


def words_before(text: str, span: Span) -> list[str]:
    """Return the last few words before a span on the same line, lowercased."""
    context = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start].rpartition(
        "\n"
    )[2]
    return _WORD.findall(context.lower())[-_CONTEXT_WORDS:]


LABELERS = {
    "pattern": pattern_vote,
    "gazetteer": gazetteer_vote,
    "context": context_vote,
}
