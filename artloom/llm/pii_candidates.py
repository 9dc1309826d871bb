"""Row-level SQL expressions that extract candidate PII spans and their features.

Every pattern is possessive or bounded, so matching runs in linear time and cannot overflow the stack on long text.
"""

from collections.abc import Mapping
from typing import NamedTuple

from artloom.functions.text import sql_text

KINDS = ("email", "ip", "card", "phone")
CONTEXT_LENGTH = 32


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost non-overlapping matches become candidates.

    If ``is_rule`` is set, a match that passes validation for its kind is always accepted.
    """

    kind: str
    pattern: str
    is_rule: bool = False


_AT_PATTERN = r"(?:@| @ | ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT_PATTERN = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"
_NAME = r"[\p{L}0-9._%+-]"
_LABEL = r"[\p{L}0-9-]++"
_NUMBER_START_PATTERN = r"[0-9](?<![0-9A-Za-z][0-9])"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email",
        rf"(?<!{_NAME}){_NAME}++{_AT_PATTERN}{_LABEL}(?:{_DOT_PATTERN}{_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        rf"{_NUMBER_START_PATTERN}[0-9]{{0,2}}(?:(?:\.|\[\.\])[0-9]{{1,3}}){{3}}(?![0-9])",
    ),
    CandidateGenerator(
        "ip",
        r"\p{XDigit}(?<![\w:]\p{XDigit})\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)",
    ),
    CandidateGenerator("card", rf"{_NUMBER_START_PATTERN}[0-9]{{12,18}}(?![0-9])"),
    CandidateGenerator(
        "card",
        _NUMBER_START_PATTERN
        + r"[0-9]{3}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[0-9(+])(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}\b",
    ),
    CandidateGenerator(
        "phone", r"(?:\+|\(?0)(?<![\w+].)[0-9](?:[ ()./-]{0,2}[0-9]){6,13}(?![0-9])"
    ),
)

# A cheap pattern that every match of a kind contains. Texts without it are not searched for that kind.
PREFILTER_PATTERNS = {
    "email": r"[@\[(]| (?i:at) [^ .]++(?:\.[^ \n]| (?i:dot) )",
    "ip": r"[0-9:]",
    "card": r"[0-9]",
    "phone": r"[0-9]",
}

# Keywords that typically precede each kind of PII, followed by those that precede non-PII numbers and addresses.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail mailto contact write courriel correo kontakt",
    "ip": "ip host server client address login connected adresse servidor",
    "card": "card visa mastercard amex credit payment karte kreditkarte carte tarjeta",
    "phone": "phone call tel telephone mobile cell fax whatsapp telefon téléphone teléfono",
}
NON_PII_KEYWORDS = "version release build section order invoice tracking serial isbn id ref sku total timestamp available"
COMMON_TLDS = "com org net edu gov io co info eu uk us de fr es"
FILE_EXTENSIONS = "png jpg gif svg js css py txt html pdf"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. The optimizer cannot inline the value, so it is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running(values: str, combine_template: str) -> str:
    """Build a prefix scan of ``values`` using ``combine_template``, with identity 0, in O(log n) passes."""
    passes = "sequence(0, int(log2(greatest(size(terms), 1))))"
    step = combine_template.format(
        "total", "coalesce(get(totals, at - shiftleft(1, pass)), 0)"
    )
    scan = f"aggregate({passes}, terms, (totals, pass) -> transform(totals, (total, at) -> {step}))"
    return let("terms", values, scan)


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def passes_luhn(digits: str) -> str:
    """Build a Luhn check: double every second digit from the right and require a digit sum divisible by 10."""
    term = "if(place % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0))"
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> {term})"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


def pii_candidates_sql(text: str) -> str:
    """Return SQL for the candidates from all generators, as an array of structs. Candidates may overlap.

    Each has its ``generator`` and ``kind`` indices, its ``start`` and ``end`` in code points, the ``value``, and the
    context ``before`` and ``after`` it, which stops at the same generator's adjacent match.
    """

    def apply_per_generator(function: str, last_argument: int, condition: str) -> str:
        calls = (
            f"if({condition.format(number=index, kind=KINDS.index(kind))}, "
            f"{function}({text}, {sql_text(pattern)}, {last_argument}), array())"
            for index, (kind, pattern, _) in enumerate(CANDIDATE_GENERATORS)
        )
        return f"array({', '.join(calls)})"

    kinds = ", ".join(
        str(KINDS.index(generator.kind)) for generator in CANDIDATE_GENERATORS
    )
    ends = running(
        "transform(found, (value, at) -> length(gaps[number][at]) + length(value))",
        "{} + {}",
    )
    candidate = f"""named_struct(
        'generator', number, 'kind', array({kinds})[number], 'start', ends[at] - length(value), 'end', ends[at],
        'value', value, 'before', right(gaps[number][at], {CONTEXT_LENGTH}),
        'after', left(gaps[number][at + 1], {CONTEXT_LENGTH}))"""
    with_offsets = let("ends", ends, f"transform(found, (value, at) -> {candidate})")
    candidates = f"flatten(transform(matches, (found, number) -> if(size(found) = 0, array(), {with_offsets})))"
    with_gaps = let(
        "gaps",
        apply_per_generator("split", -1, "size(matches[{number}]) > 0"),
        candidates,
    )
    prefilter_flags = (
        f"array({', '.join(_rlike(text, PREFILTER_PATTERNS[kind]) for kind in KINDS)})"
    )
    return let(
        "matches",
        let(
            "traced",
            prefilter_flags,
            apply_per_generator("regexp_extract_all", 0, "traced[{kind}]"),
        ),
        with_gaps,
    )


def is_rule_validated(span: str) -> str:
    """Build a predicate for candidates that come from a strict rule and pass validation for their kind."""
    value = f"{span}.value"
    digits = extract_digits(f"{span}.value")
    rule_indices = ", ".join(
        str(index)
        for index, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.is_rule
    )
    checks = {
        "email": "true",
        "ip": _has_valid_octets(value),
        "card": f"if(length({digits}) BETWEEN 16 AND 19, {passes_luhn(digits)}, false)",
        "phone": f"length({digits}) BETWEEN 8 AND 15",
    }
    return f"if({span}.generator IN ({rule_indices}), {_case_by_kind(span, checks)}, false)"


def features(span: str) -> dict[str, str]:
    """Return SQL expressions for a candidate's format and context features, by name. Each yields a small integer."""
    value, before, after = (f"{span}.{field}" for field in ("value", "before", "after"))
    digits = extract_digits(value)
    checks = {
        "email": _rlike(value, rf"(?i)\b{_regex_alternation(COMMON_TLDS)}\z"),
        "ip": _has_valid_octets(value),
        "card": f"if(length({value}) < 40, {passes_luhn(digits)}, false)",
        "phone": _rlike(value, r"\A[+(]|\A00"),
    }
    counts = {
        "generator": f"{span}.generator",
        "kind": f"{span}.kind",
        "length": f"length({value})",
        "digits": f"length({digits})",
        "digit_groups": f"regexp_count({value}, '[0-9]+')",
        "first_digit": f"instr('0123456789', left({digits}, 1))",
        "first_group": f"length(regexp_extract({value}, '[0-9]+', 0))",
        "last_group": f"length(regexp_extract(reverse({value}), '[0-9]+', 0))",
        **{
            name: f"length({value}) - length(replace({value}, '{char}'))"
            for name, char in _PUNCTUATION_CHARS.items()
        },
    }
    flags = {
        "passes_check": _case_by_kind(span, checks),
        "is_disguised": _rlike(value, r"(?i)[\[(](?:at|dot|\.)[\])]| dot "),
        "is_file_name": _rlike(
            value, rf"(?i)\.{_regex_alternation(FILE_EXTENSIONS)}\z"
        ),
        "is_monotonous": _rlike(digits, r"([0-9])\1{5}"),
        "own_cue": _case_by_kind(
            span,
            {
                kind: _rlike(before, _context_keyword_pattern(words))
                for kind, words in CONTEXT_KEYWORDS.items()
            },
        ),
        "other_cue": _rlike(before, _context_keyword_pattern(NON_PII_KEYWORDS)),
        "glued_before": _rlike(before, r"(?:[\w$€#]|\w[./-])\z"),
        "glued_after": _rlike(after, r"\A(?:\w|[./-]\w)"),
        "number_before": _rlike(before, r"[0-9)] \z"),
        "number_after": _rlike(after, r"\A [0-9]"),
        "unit_after": _rlike(after, r"(?i)\A ?(?:usd|eur|ms|bytes|km|kg)\b"),
    }
    capped = {name: f"least({count}, 63)" for name, count in counts.items()}
    return capped | {name: f"int({flag})" for name, flag in flags.items()}


_PUNCTUATION_CHARS = {
    "spaces": " ",
    "dots": ".",
    "dashes": "-",
    "colons": ":",
    "slashes": "/",
    "at_signs": "@",
}


def _rlike(text: str, pattern: str) -> str:
    return f"({text} RLIKE {sql_text(pattern)})"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _context_keyword_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}})[^0-9@]*\z"


def _has_valid_octets(value: str) -> str:
    return f"forall(split(translate({value}, '[]', ''), '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"


def _case_by_kind(span: str, cases: Mapping[str, str]) -> str:
    return f"CASE {span}.kind {' '.join(f'WHEN {KINDS.index(kind)} THEN {case}' for kind, case in cases.items())} END"
