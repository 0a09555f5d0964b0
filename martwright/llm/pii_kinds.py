"""PII type definitions: candidate span finders and the labeling functions that vote on them."""

import ipaddress
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from martwright.llm.weak_supervision import FEATURE_SLOTS

_CONTEXT_CHARS = 40
_TOKEN = re.compile(r"\w+")


class Candidate(NamedTuple):
    """A span's text, its lowercase words, and up to three context words per side, nearest first."""

    text: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, start: int, end: int) -> "Candidate":
        """Build a candidate from ``text[start:end]`` and its surrounding context."""
        before = _TOKEN.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())
        after = _TOKEN.findall(text[end : end + _CONTEXT_CHARS].lower())
        span = text[start:end]
        return cls(
            span, _TOKEN.findall(span.lower()) or [""], before[:-4:-1], after[:3]
        )

    def features(self) -> list[int]:
        """Return hashed classifier features: span shape, first and last word, and context words."""
        shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", self.text))
        context_words = [*self.before, "", ""][:2] + [*self.after, "", ""][:2]
        values = enumerate((shape, self.words[0], self.words[-1], *context_words))
        return [
            zlib.crc32(f"{index} {value}".encode()) % FEATURE_SLOTS
            for index, value in values
        ]


Labeler = Callable[[Candidate], int]


@dataclass(frozen=True)
class SpanFinder:
    """Finds one type of span: leftmost, non-overlapping regex matches that pass ``valid``.

    A capture group in a lookahead extends the span. ``hint`` is a cheap prefilter: texts that do
    not match it are skipped.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each valid match, in code points."""
        for match in re.finditer(self.pattern, text):
            start = match.start()
            end = match.end(match.lastindex or 0)
            if self.valid(text[start:end]):
                yield start, end


@dataclass(frozen=True)
class PiiKind:
    """A PII type. Each type has its own models.

    Attributes:
        loose: finds candidate spans for the models to classify.
        labelers: labeling functions that vote on the candidates, keyed by name.
        strict: finds spans that are always reported. Their context is also used for training.
    """

    loose: SpanFinder
    labelers: dict[str, Labeler]
    strict: SpanFinder | None = None

    def votes(self, candidate: Candidate) -> list[int]:
        """Return each labeling function's vote on the candidate."""
        return [labeler(candidate) for labeler in self.labelers.values()]


def _regex_labeler(yes: str, no: str = "(?!)") -> Labeler:
    return lambda span: (
        -1 if re.search(no, span.text) else int(bool(re.search(yes, span.text)))
    )


def _listed(
    select_words: Callable[[Candidate], list[str]], yes: str, no: str = ""
) -> Labeler:
    positive_words = frozenset(yes.split())
    negative_words = frozenset(no.split())

    def vote(span: Candidate) -> int:
        words = select_words(span)
        return (
            int(not positive_words.isdisjoint(words))
            if negative_words.isdisjoint(words)
            else -1
        )

    return vote


def _context_labelers(yes: str, no: str) -> dict[str, Labeler]:
    return {
        "before": _listed(lambda span: span.before, yes, f"{no} {_SAMPLE_CUES}"),
        "after": _listed(lambda span: span.after[:2], yes, _UNITS),
    }


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _ipv6_syntax(span: Candidate) -> int:
    try:
        ipaddress.IPv6Address(span.text)
    except ValueError:
        return -1
    return 1


def _iban_checksum(span: Candidate) -> int:
    iban = span.text.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 1 if int(digits) % 97 == 1 else -1


# Gazetteers and context cues in English, German, French and Spanish.
_GIVEN_NAMES = """
    ahmed alice ana andreas anna antonio barbara carlos carmen catherine charles claire daniel david
    elena elizabeth emily emma fatima francisco george hans isabel james jane javier jean jennifer
    jessica john jose josé joseph juan julia karen klaus laura linda louis lucia luis manuel maria
    maría marie mary michael michel miguel mohammed monika nicolas olivia patricia paul pedro peter
    petra philippe pierre priya richard robert sabine sarah sophie stefan susan thomas wei william
"""
_SURNAMES = """
    anderson becker bernard brown chen clark davis doe dubois dupont durand fernandez fischer garcia
    garcía gomez gonzalez harris hernandez hoffmann jackson johnson jones khan kim kumar laurent lee
    leroy lewis lopez martin martinez meyer miller moore moreau müller nguyen patel perez petit
    robinson rodriguez sanchez schmidt schneider schulz singh smith taylor thompson wagner walker
    wang weber williams wilson zhang
"""
_NOT_GIVEN_NAMES = (
    "a das der die el la le les los new north saint san santa south the this united"
)
_NOT_SURNAMES = """
    airport avenue bank city college company corporation county hospital hotel inc institute license
    ltd museum park public river road school square station street university
"""
_TITLES = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
_STREET_TYPES = (
    "ave avenue blvd boulevard court drive lane place rd road st street terrace way"
)
_STREET_PREFIXES = "avenida avenue boulevard calle chemin plaza rue"
_MAIL_DOMAINS = "com de edu es fr gmail gmx hotmail net org outlook uk yahoo"
_CARD_ISSUERS = "amex diners discover girocard jcb maestro mastercard unionpay visa"
_IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se"
_SAMPLE_CUES = "dummy fake placeholder sample"
_NON_PII_NUMBER_CUES = (
    "article doi ean invoice isbn order part pi serial sku timestamp tracking version"
)
_UNITS = "bytes dollars euros kg km meters miles people percent seconds units years"

_DIGIT = "[0-9]"
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_WORD = f"{_CAPITAL}{_SMALL}{{1,30}}+"
_TITLE_DOT = "|".join(rf"(?<={title})\." for title in _TITLES.split())
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

PII_KINDS = (
    PiiKind(
        # The second alternative consumes long runs without an @ to avoid quadratic matching time.
        strict=SpanFinder(
            "email",
            "@",
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+|[A-Za-z0-9._%+-]{32,}",
            lambda text: "@" in text,
        ),
        loose=SpanFinder(
            "spelled_email",
            r"t(?:(?<=[\[(]at)[\])]|(?<=[ \[(]dot)[ \])])",
            rf"(?<![\w.])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[a-z]{{2,63}}\b){{1,3}}",
        ),
        labelers={
            "shape": _regex_labeler(r"@|[\[(]at[\])]| at \S+ dot "),
            "domain": _listed(lambda span: span.words[-3:], _MAIL_DOMAINS),
            **_context_labelers(
                "contact correo courriel email mail reach write",
                "available hosted visit",
            ),
        },
    ),
    PiiKind(
        strict=SpanFinder(
            "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip
        ),
        loose=SpanFinder(
            "ipv6", ":", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){3,7}(?![\w:])"
        ),
        labelers={
            "shape": _regex_labeler(r"^[23]\w{3}:|\."),
            "syntax": lambda span: 1 if "." in span.text else _ipv6_syntax(span),
            **_context_labelers(
                "address client from host ip ipv6 login", "duration mac time"
            ),
        },
    ),
    PiiKind(
        strict=SpanFinder("card", _DIGIT, r"[0-9](?:[\x20-]?[0-9])++", _is_card),
        loose=SpanFinder(
            "account_number",
            _DIGIT,
            r"[0-9](?<![\w.].)(?:[0-9]{7,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?!\w|\.[0-9])",
        ),
        labelers={
            "shape": _regex_labeler(r"^(?:[0-9][ -]?){16}$", no=r"0{8}"),
            "issuer": _listed(lambda span: span.before + span.after, _CARD_ISSUERS),
            **_context_labelers(
                "account card carte compte cuenta karte konto tarjeta",
                _NON_PII_NUMBER_CUES,
            ),
        },
    ),
    PiiKind(
        strict=SpanFinder(
            "phone",
            _DIGIT,
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda text: 9 <= len(_extract_digits(text)) <= 15,
        ),
        loose=SpanFinder(
            "local_phone",
            _DIGIT,
            r"[(0-9](?<![\w.+-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])",
            lambda text: 7 <= len(_extract_digits(text)) <= 12,
        ),
        labelers={
            "shape": _regex_labeler(
                r"(?:\(\d{3}\) |\b\d{3}[.-])\d{3}[.-]\d{4}$|^0\d(?:[ .]\d\d){4}$",
                no=r"^(?:19|20)\d\d\b|^\d\d[./]\d\d[./]\d{4}$|^\d+\.\d+$",
            ),
            **_context_labelers(
                "call cell fax mobile phone tel telefon teléfono téléphone",
                _NON_PII_NUMBER_CUES,
            ),
        },
    ),
    PiiKind(
        loose=SpanFinder(
            "iban",
            _DIGIT,
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        ),
        labelers={
            "checksum": _iban_checksum,
            "country": _listed(lambda span: [span.words[0][:2]], _IBAN_COUNTRIES),
            **_context_labelers(
                "account bank compte cuenta iban konto transfer", _NON_PII_NUMBER_CUES
            ),
        },
    ),
    PiiKind(
        loose=SpanFinder(
            "national_id",
            _DIGIT,
            r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        ),
        labelers={
            "shape": _regex_labeler("", no=r"^(?:000|666|9)|-00-|0000$"),
            **_context_labelers(
                "id security social ssn taxpayer", _NON_PII_NUMBER_CUES
            ),
        },
    ),
    PiiKind(
        loose=SpanFinder(
            "birth_date",
            _DIGIT,
            r"\d(?<![\w./-].)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})\b",
        ),
        labelers=_context_labelers(
            "birth birthday born dob geboren nacida nacido né née", "posted updated"
        ),
    ),
    PiiKind(
        loose=SpanFinder(
            "street_address",
            _DIGIT,
            rf"\d(?<![\w.].)\d{{0,4}},? (?:(?:{'|'.join(_STREET_PREFIXES.split())}) "
            rf"(?:d[eu] )?(?:la )?{_WORD}|{_WORD}(?: {_WORD}){{1,2}})",
        ),
        labelers={
            "street": _listed(
                lambda span: span.words[1:], f"{_STREET_TYPES} {_STREET_PREFIXES}"
            ),
            **_context_labelers(
                "address adresse deliver habite live lives resides vive", "chapter page"
            ),
        },
    ),
    PiiKind(
        loose=SpanFinder(
            "person_name",
            "",
            rf"{_CAPITAL}(?<!\w.){_SMALL}{{1,30}}+"
            rf"(?=((?:(?=\.)(?:{_TITLE_DOT}))? (?:{_CAPITAL}\. )?{_WORD}(?:-?{_WORD})?\b))",
        ),
        labelers={
            "title": _regex_labeler(rf"^(?:{'|'.join(_TITLES.split())})\b"),
            "given_name": _listed(
                lambda span: span.words[:-1], _GIVEN_NAMES, _NOT_GIVEN_NAMES
            ),
            "surname": _listed(lambda span: span.words[-1:], _SURNAMES, _NOT_SURNAMES),
            "before": _listed(
                lambda span: span.before[:1], f"{_TITLES.lower()} dear name patient"
            ),
            "after": _listed(
                lambda span: span.after[:1], "aged born said says", _NOT_SURNAMES
            ),
        },
    ),
)
