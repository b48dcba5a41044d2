"""SQL expressions that extract candidate PII spans and apply weak labelers to them."""

from collections.abc import Callable, Mapping
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.llm.frames import let

VALIDATED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*VALIDATED_KINDS, "number", "secret", "name")

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = (
    "Ana Anna Antonio Barbara Carlos Carmen Catherine Charles Daniel David Elizabeth Emily Emma "
    "Francisco Hans Isabelle James Jane Jean Jennifer John José Joseph Juan Julia Klaus Laura "
    "Linda Luis Manuel Maria María Marie Mary Michael Michel Monika Nathalie Patricia Paul Peter "
    "Pierre Richard Robert Sarah Sophie Susan Thomas Ursula William Wolfgang"
).split()
SURNAMES = (
    "Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García González Johnson "
    "Jones López Martin Martínez Meyer Miller Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt "
    "Schneider Smith Taylor Wagner Weber Williams Wilson"
).split()
# Words that mark a capitalised phrase as a location or an organisation.
INSTITUTIONS = (
    "Airport Avenue Bank Church City College Company Hospital Hotel Inc Institute Ltd Museum Park "
    "Road Saint San Santa School Square Street University"
).split()
# Words that precede a name but are not part of it.
SALUTATIONS = (
    "Call Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora"
).split()

_NAME_WORD = rf"(?!(?:{'|'.join(SALUTATIONS)})\b)\p{{Lu}}\p{{Ll}}++"
_CONTEXT_CHARS = 40


class CandidateFinder(NamedTuple):
    """Finds the leftmost non-overlapping matches of ``pattern`` in texts with a ``trigger``."""

    kind: str
    trigger: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None
    """Matches that pass are always PII. Those that fail go to the labelers as kind ``number``."""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), passes_luhn
    ).otherwise(False)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on any input.
FINDERS = (
    CandidateFinder(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateFinder(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
        ),
    ),
    CandidateFinder("card", "digit", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateFinder(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
    CandidateFinder(
        "phone",
        "digit",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}\b",
    ),
    CandidateFinder("secret", "digit", r"(?<![\w+-])[\w+-]{20,}+"),
    # Shorter secrets are candidates only if they appear in an assignment and contain a digit.
    CandidateFinder(
        "secret",
        "assignment",
        r"(?<=[=:] ?['\"]?)(?=[A-Za-z_+-]*+[0-9])[\w+-]{6,19}+(?![\w+-])",
    ),
    CandidateFinder(
        "name", "any", rf"(?=\p{{Lu}})(?<!\p{{L}}){_NAME_WORD}(?: {_NAME_WORD})++"
    ),
)


class Labeler(NamedTuple):
    """Votes on one candidate field using per-kind patterns. Negative patterns take precedence."""

    name: str
    field: str
    supports: Mapping[str, str]
    objects: Mapping[str, str]

    def vote(self, candidate: Column) -> Column:
        """Return 1 for PII, -1 for non-PII, or 0 to abstain."""
        vote = F.when(F.lit(False), 0)
        for label, patterns in ((-1, self.objects), (1, self.supports)):
            for kind, pattern in patterns.items():
                is_match = (candidate["kind"] == kind) & candidate[self.field].rlike(
                    pattern
                )
                vote = vote.when(is_match, label)
        return vote.otherwise(0)


def _any_word_pattern(words: str | list[str]) -> str:
    word_list = words.split() if isinstance(words, str) else words
    return rf"(?<!\p{{L}})(?:{'|'.join(word_list)})(?!\p{{L}})"


def _context_cue_pattern(words: str) -> str:
    """Build a regex that matches any of ``words`` among the last three words before a span."""
    return rf"(?iu){_any_word_pattern(words)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*$"


_CARD_ISSUER_PATTERN = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|62|65)(?:[ -]?[0-9]){11}"
_NON_PII_PATTERN = _context_cue_pattern(
    "build checksum commit doi hash invoice isbn md5 order release sha sku version"
)

LABELERS = (
    Labeler(
        "layout",
        "value",
        supports={
            "email": r"\.[A-Za-z]{2,}$",
            "ip": r"^[1-9][0-9]{1,2}\.",
            "card": "^[0-9]{4}(?:[ -]?[0-9]{4}){3}",
            "phone": r"^\+|^\([0-9]{3}\)|^[0-9]{3}([.-])[0-9]{3}\1",
            "number": r"^(?:\d{3}-\d{2}-\d{4}|\d{4}(?:[ -]\d{4}){3}|3[47]\d{13})$",
            "secret": "^(?=.{20})(?=.*[a-z])(?=.*[A-Z])(?:[^0-9]++[0-9]++){3}",
        },
        objects={
            "number": r"^.{0,8}$|^\d{4}-\d\d-\d\d|^[\d.]*\.\d+$|^(?:(?:19|20)\d\d\b ?)++$",
            "secret": "^[^0-9]*$|^[^A-Za-z]*$|(?:[a-z]{3}[_-][a-z]{3}.*){2}",
            "name": r"^(?:\S+ ){4}|^(\S+) \1\b",
        },
    ),
    Labeler(
        "known_start",
        "value",
        supports={
            "card": _CARD_ISSUER_PATTERN,
            # A number with 16 or more digits already failed validation, so it cannot be a card.
            "number": _CARD_ISSUER_PATTERN + "(?:[ -]?[0-9]){0,2}$",
            "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
            "secret": "^(?:AKIA|AIza|gh[pos]_|sk[_-]|xox[bp]-)",
            "name": _any_word_pattern(GIVEN_NAMES) + " ",
        },
        objects={
            "email": "(?i)^(?:admin|info|no-?reply|support)@",
            "ip": r"^(?:0|127|255)\.",
            "name": "^" + _any_word_pattern("The Der Die Das Le La Les El Los Las New"),
        },
    ),
    Labeler(
        "known_end",
        "value",
        supports={
            "email": r"(?i)\.(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
            "name": _any_word_pattern(SURNAMES) + "$",
        },
        objects={
            "email": r"(?i)\.(?:css|gif|jpg|js|png|svg)$",
            "name": _any_word_pattern(INSTITUTIONS),
        },
    ),
    Labeler(
        "cue_before",
        "before",
        supports={
            "email": _context_cue_pattern("contact correo courriel email mail write"),
            "ip": _context_cue_pattern("address client host ip login"),
            "card": _context_cue_pattern("card carte karte mastercard tarjeta visa"),
            "phone": _context_cue_pattern(
                "call fax mobile phone tel telefon teléfono téléphone"
            ),
            "number": _context_cue_pattern(
                "account card iban konto passport phone ssn tel"
            ),
            "secret": _context_cue_pattern("bearer key passwd password secret token"),
            "name": _any_word_pattern([*SALUTATIONS, "name is", "signed"])
            + r"\P{L}{1,3}$",
        },
        objects=dict.fromkeys(
            ("ip", "card", "phone", "number", "secret"), _NON_PII_PATTERN
        ),
    ),
    Labeler(
        "stands_alone",
        "neighbours",
        supports=dict.fromkeys(VALIDATED_KINDS, r"^[\s(:][\s.,;)]$"),
        objects={
            **dict.fromkeys(("ip", "card", "phone", "number"), r"[\p{L}_/]"),
            "secret": "/",
        },
    ),
)


def candidates(text: Column) -> Column:
    """Return all candidate spans with ``kind``, ``start``, ``end``, ``is_valid`` and ``votes``."""

    def run_finders(triggers: Column) -> Column:
        matches = (
            F.when(triggers[finder.trigger], _matches(text, finder))
            for finder in FINDERS
        )
        return F.flatten(F.array_compact(F.array(*matches)))

    def add_votes(candidate: Column) -> Column:
        # Passing checksum or range validation also counts as a vote.
        votes = candidate["is_valid"].cast("int"), *(
            labeler.vote(candidate) for labeler in LABELERS
        )
        fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "is_valid")
        )
        return F.struct(*fields, F.array(*votes).alias("votes"))

    triggers = {
        "at_sign": text.contains("@"),
        "assignment": text.contains("=") | text.contains(":"),
        "digit": text.rlike("[0-9]"),
        "any": F.lit(True),
    }
    return F.transform(let(_struct(triggers), run_finders), add_votes)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima in O(log n) passes instead of n appends."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda k: F.pow(2, k).cast("int")), array, scan_step
        )

    return let(values, scan)


def _matches(text: Column, finder: CandidateFinder) -> Column:
    """Return the matched spans, or null if none. Offsets are cumulative match and gap lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, add),
            lambda end, i: let(
                (
                    finder.is_valid(values[i])
                    if finder.is_valid
                    else F.lit(None).cast("boolean")
                ),
                lambda is_valid: _struct(
                    {
                        "kind": F.when(~is_valid, "number").otherwise(finder.kind),
                        "start": end - F.length(values[i]),
                        "end": end,
                        "is_valid": is_valid.eqNullSafe(True),
                        "value": values[i],
                        "before": F.right(gaps[i], F.lit(_CONTEXT_CHARS)),
                        "neighbours": F.concat(
                            F.lpad(F.right(gaps[i], F.lit(1)), 1, " "),
                            F.rpad(gaps[i + 1], 1, " "),
                        ),
                    }
                ),
            ),
        )

    def build_spans_or_null(values: Column) -> Column:
        spans = let(
            F.split(text, finder.pattern), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, spans)

    return let(
        F.regexp_extract_all(text, F.lit(finder.pattern), 0), build_spans_or_null
    )


def _struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
