"""Detect personal data (PII) by matching regexes, validating the matches and scoring them by context words.

Runs in a single scan using only built-in functions. The patterns take linear time and do not grow the stack, even on
very long digit sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import sql_string
from kerbline.llm.frames import let, with_struct_fields
from kerbline.llm.matches import find_matches, prefix_scan

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

_HEX_GROUPS = "[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*"
_CODE_POINT_OFFSETS = "hit.end - length(hit.value) AS start, hit.end AS end"
_BYTE_OFFSETS = "hit.byte_end - octet_length(hit.value) AS start, hit.byte_end AS end"


def _strip_non_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def is_ip_address(value: str) -> str:
    return f"forall(split({value}, '[.]'), part -> try_cast(part AS int) <= 255)"


def is_ipv6_address(value: str) -> str:
    """Check for eight groups, or three to seven with one ``::``. Shorter matches are usually source code, not hosts."""
    n_groups = f"regexp_count({value}, '[^:]+')"
    is_uncompressed = f"{n_groups} = 8 AND {value} RLIKE '^{_HEX_GROUPS}$'"
    return f"({is_uncompressed} OR {n_groups} IN (3, 4, 5, 6, 7) AND {value} RLIKE '^({_HEX_GROUPS})?::({_HEX_GROUPS})?$')"


def is_phone_number(value: str) -> str:
    return f"length({_strip_non_digits(value)}) IN (9, 10, 11, 12, 13, 14, 15)"


def is_card_number(value: str) -> str:
    """Check for 13 to 19 digits with a valid Luhn checksum, which doubles every second digit from the right."""
    terms = """transform(split(reverse(digits), ''), (digit, i) ->
        if(i % 2 = 0, int(digit), 2 * int(digit) - if(digit < '5', 0, 9)))"""
    luhn = f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"
    return let(
        "digits",
        _strip_non_digits(value),
        f"if(length(digits) >= 13 AND length(digits) <= 19, {luhn}, false)",
    )


def is_iban(value: str) -> str:
    """Validate the checksum: move the first four characters to the end, map letters to 10-35 and expect 1 modulo 97."""
    mod97_step = "(rest, symbol) -> (rest * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97"
    rotated = "substr(account, 5) || substr(account, 1, 4)"
    return let(
        "account",
        f"replace({value}, ' ')",
        f"aggregate(split({rotated}, ''), 0, {mod97_step}) = 1",
    )


def is_ssn(value: str) -> str:
    """Check that a US Social Security number has no all-zero group and that its area is neither 666 nor above 899."""
    return f"{value} NOT RLIKE '^(000|666|9)|-00-|-0000'"


def is_nir(value: str) -> str:
    """Validate the two trailing mod-97 check digits of a French social security number."""
    return let(
        "number",
        f"bigint({_strip_non_digits(value)})",
        "97 - number DIV 100 % 97 = number % 100",
    )


def is_dni(value: str) -> str:
    return f"endswith({value}, substr('{DNI_LETTERS}', int({_strip_non_digits(value)}) % 23 + 1, 1))"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data. ``confirm`` maps a match's SQL expression to a validation predicate.

    A valid match starts at ``score``, which is boosted if a ``context`` word is nearby. If ``certain`` is set, it is
    reported regardless of its score. ``trace`` is a cheap prefilter regex that every valid match must contain. Texts
    that fail it are skipped for this kind, and recognizers with the same prefilter share one evaluation of it.
    """

    kind: str
    regex: str
    confirm: Callable[[str], str] | None
    score: float
    context: str
    certain: bool = False
    trace: str = ""


@dataclass(frozen=True)
class ContextScoring:
    """Context window in bytes around a span, the boost for context words and the penalty for words in ``doubts``."""

    before: int = 48
    after: int = 24
    boost: float = 0.35
    penalty: float = 0.3
    doubts: str = (
        "version build isbn sku serial order invoice tracking dummy"
        " bestellung rechnung seriennummer commande facture série pedido factura versión"
    )


def _with_word_boundaries(regex: str) -> str:
    """Wrap ``regex`` so that it does not match inside a longer word or number."""
    return rf"(?=[0-9(])(?<![0-9A-Za-z+])(?<![0-9)][ .-])(?:{regex})(?![0-9A-Za-z]|[.-][0-9])"


_IBAN_PATTERN = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_TWO_DIGITS = "[0-9][ .-]?[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# Obfuscated forms of "@" and "." used to hide email addresses from crawlers.
_AT, _DOT = (rf" ?[\[({{](?i:{word})[\])}}] ?" for word in ("at|@", r"dot|\."))
# Printed number formats of the major card networks.
_CARD_PATTERN = "(?:2[2-7]|35|4[0-9]|5[1-5]|6[0-9])[0-9]{2}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}"
_CARD_WORDS = (
    "card credit debit visa mastercard amex cvv karte kreditkarte carte tarjeta"
)
_EMAIL_WORDS = "email mail mailto contact kontakt courriel correo contacto"
_HOST_WORDS = "address host client login adresse dirección"
_PHONE_WORDS = "phone telephone tel mobile cell fax call telefon handy téléphone tél portable teléfono móvil"

RECOGNIZERS = (
    Recognizer(
        "email",
        # A match can only start at the beginning of a run of local-part characters or right after the previous match.
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        0.8,
        _EMAIL_WORDS,
        certain=True,
        trace="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_ip_address,
        0.6,
        f"ip ipv4 {_HOST_WORDS}",
        certain=True,
        trace=_TWO_DIGITS,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        is_card_number,
        0.6,
        _CARD_WORDS,
        certain=True,
        trace=_TWO_DIGITS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        0.6,
        _PHONE_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        f"(?=[A-Z]{{2}}[0-9])(?<![0-9A-Za-z])(?:{_IBAN_PATTERN})(?![0-9A-Za-z])",
        is_iban,
        0.85,
        "iban account bank konto compte banque cuenta banco",
        trace=_TWO_DIGITS,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        is_ssn,
        0.5,
        "ssn social security taxpayer",
        trace=_TWO_DIGITS,
    ),
    Recognizer(
        "nir",
        _with_word_boundaries("[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}"),
        is_nir,
        0.5,
        "nir insee sécu sécurité sociale",
        trace=_TWO_DIGITS,
    ),
    Recognizer(
        "dni",
        _with_word_boundaries("[0-9]{8}-?[A-Z]"),
        is_dni,
        0.5,
        "dni nif documento identidad",
        trace=_TWO_DIGITS,
    ),
    Recognizer(
        "local_phone",
        _with_word_boundaries(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{3,4}|0[1-9](?:[ ./-]?[0-9]){7,11}"
        ),
        is_phone_number,
        0.3,
        _PHONE_WORDS,
        trace=_TWO_DIGITS,
    ),
    Recognizer(
        "card_among_digits",
        # The greedy "card" pattern also consumes an adjacent expiry date or security code, which fails the checksum.
        rf"(?=[2-6][0-9]{{3}})(?<![0-9])(?:(?<=[0-9][ -])(?:{_CARD_PATTERN})(?![0-9])|(?:{_CARD_PATTERN})(?=[ -][0-9]))",
        is_card_number,
        0.3,
        f"{_CARD_WORDS} cvc exp expires expiry",
        trace=_TWO_DIGITS,
    ),
    Recognizer(
        "ipv6",
        r"(?=[0-9A-Fa-f]{0,4}+:)(?<![0-9A-Za-z:])[0-9A-Fa-f:]{6,39}+(?![0-9A-Za-z:]|\.[0-9])",
        is_ipv6_address,
        0.5,
        f"ip ipv6 {_HOST_WORDS}",
        trace=":[0-9A-Fa-f]",
    ),
    Recognizer(
        "spelled_email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)++",
        None,
        0.5,
        _EMAIL_WORDS,
        trace=r"[\[({](?i:at|@)",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    context: ContextScoring = ContextScoring(),
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``personal_data``: all spans detected in ``text``, as structs of kind, start, end and a score from 0 to 1.

    Offsets are 0-based code points, and the end is exclusive. Each recognizer finds its leftmost non-overlapping
    matches. A match is dropped, without retrying its substrings, if it fails validation or if it scores below
    ``min_score`` and the recognizer is not ``certain``. Spans are sorted by recognizer order, then by start. Spans of
    different kinds may overlap.

    Null and empty texts have no spans, and text length is not limited. Rows are scanned independently, so duplicates
    and null ids are preserved. An existing ``personal_data`` column is overwritten, and empty input gives empty output.
    """
    spans = _find_all_spans(recognizers, context, min_score, _CODE_POINT_OFFSETS)
    return docs.withColumn("personal_data", F.expr(let("bytes", "binary(text)", spans)))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    context: ContextScoring = ContextScoring(),
    min_score: float = 0.5,
) -> DataFrame:
    """Replace :func:`find_personal_data` spans in ``text`` with placeholders like ``<EMAIL>`` and add ``n_redacted``.

    Overlapping spans are merged into one placeholder so that each is fully redacted. Its kind comes from the earliest
    span, with ties broken by longest span, then alphabetically by kind. ``n_redacted`` counts the placeholders.

    Null and empty texts are unchanged, invalid bytes become U+FFFD, and text length is not limited. Rows are processed
    independently, so duplicates and null ids are preserved. An existing ``n_redacted`` column is overwritten, and empty
    input gives empty output.
    """
    sorted_spans = f"""sort_array(transform({_find_all_spans(recognizers, context, min_score, _BYTE_OFFSETS)}, span ->
        struct(span.start AS start, -span.end AS longest_first, span.kind AS kind, span.end AS end)))"""
    # Emit a placeholder for each span that does not start inside an earlier one.
    placeholders = """filter(
        transform(found, (span, i) -> struct(span, coalesce(get(reach, i - 1), 0) AS covered)),
        mark -> mark.span.start >= mark.covered)"""
    gap = "string(substr(bytes, mark.covered + 1, mark.span.start - mark.covered))"
    segments = (
        f"transform(marks, mark -> concat({gap}, '<', upper(mark.span.kind), '>'))"
    )
    suffix = "string(substr(bytes, element_at(reach, -1) + 1))"
    result = let(
        "marks",
        placeholders,
        f"struct(array_join({segments}, '') || {suffix} AS text, size(marks) AS n_redacted)",
    )
    result = let(
        "reach",
        prefix_scan("transform(found, span -> span.end)", "greatest({}, {})"),
        result,
    )
    result = let(
        "found",
        sorted_spans,
        f"if(size(found) = 0, struct(text AS text, 0 AS n_redacted), {result})",
    )
    return with_struct_fields(
        docs,
        F.expr(
            let("text", "make_valid_utf8(text)", let("bytes", "binary(text)", result))
        ),
    )


def _find_all_spans(
    recognizers: Sequence[Recognizer],
    context: ContextScoring,
    min_score: float,
    offsets_sql: str,
) -> str:
    prefilter_aliases = {
        recognizer.trace: f"has_trace_{index}"
        for index, recognizer in enumerate(recognizers)
    }
    span_exprs = (
        f"if({prefilter_aliases[recognizer.trace]}, {_find_recognizer_spans(recognizer, context, min_score, offsets_sql)}, array())"
        for recognizer in recognizers
    )
    spans = f"concat({', '.join(span_exprs)})"
    for prefilter, alias in prefilter_aliases.items():
        spans = let(alias, f"text RLIKE {sql_string(prefilter)}", spans)
    return spans


def _find_recognizer_spans(
    recognizer: Recognizer, context: ContextScoring, min_score: float, offsets_sql: str
) -> str:
    hits = find_matches(recognizer.regex, end="length", byte_end="octet_length")
    if recognizer.confirm:
        hits = f"filter({hits}, hit -> {recognizer.confirm('hit.value')})"
    boost = f"if({_context_contains_any(recognizer.context)}, {context.boost}D, 0)"
    penalty = f"if({_context_contains_any(context.doubts)}, {context.penalty}D, 0)"
    adjusted_score = let(
        "nearby",
        _extract_context(context),
        f"{recognizer.score}D + {boost} - {penalty}",
    )
    score = f"round(greatest(least({adjusted_score}, 1), 0), 6)"
    spans = f"transform({hits}, hit -> struct({sql_string(recognizer.kind)} AS kind, {offsets_sql}, {score} AS score))"
    return (
        spans
        if recognizer.certain
        else f"filter({spans}, span -> span.score >= {min_score}D)"
    )


def _extract_context(context: ContextScoring) -> str:
    """Build SQL for the text on both sides of ``hit``, sliced from ``bytes`` for constant-time indexing."""
    before = f"substr(bytes, greatest(first - {context.before}, 0) + 1, least(first, {context.before}))"
    after = f"substr(bytes, hit.byte_end + 1, {context.after})"
    context_text = f"make_valid_utf8(concat(string({before}), ' ', string({after})))"
    return let("first", "hit.byte_end - octet_length(hit.value)", context_text)


def _context_contains_any(words: str) -> str:
    alternation = "|".join(rf"\Q{word}\E" for word in words.split())
    return (
        "nearby RLIKE " + sql_string(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})")
        if alternation
        else "false"
    )
