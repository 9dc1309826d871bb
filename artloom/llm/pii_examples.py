"""Generate synthetic labelled data by inserting random PII and hard negatives into passages from the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.functions.text import sql_text
from artloom.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    extract_digits,
    let,
    passes_luhn,
)
from artloom.operators.ranking import top_rows

PASSAGE_LENGTH = 80

# Format placeholders: # is a digit, N a digit from 2 to 9, X a letter, H a hexadecimal digit, O an octet (0-255), E a
# common top-level domain, and L the Luhn check digit. The formats under "other" are non-PII hard negatives.
FORMATS = {
    "email": (
        "XXXXX@XXXXXX.E",
        "XXXX.XXXXX##@XXXX#.XXXXX.E",
        "XXéXX@XXüXX.E",
        "XXXXX [at] XXXXX [dot] E",
        "XXXXXX(at)XXXXX.E",
        "XXXX at XXXXXX dot E",
        "XXX.XXXXX @ XXXXX.E",
        "XXXX[at]XXXXXXX[dot]XXXX[dot]E",
    ),
    "ip": (
        "O.O.O.O",
        "10.O.O.O",
        "192.168.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "2001:HHH::HHHH:HHHH",
        "fe80::HHHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "4##############L",
        "5##############L",
        "N##############L",
        "4### #### #### ###L",
        "5###-####-####-###L",
        "4###.####.####.###L",
        "37############L",
        "34## ###### ####L",
        "4### #### #### ####",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+1 N## N## ####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "+44 N# #### ####",
        "+49 N## #######",
        "+33 N ## ## ## ##",
        "+N##########",
        "0N# #### ####",
        "0N ## ## ## ##",
        "(0N#) #######",
        "0N##/#######",
        "0049 N## ######",
    ),
    "other": (
        "################",
        "N###############",
        "1############",
        "978##########",
        "###################",
        "1#########",
        "0000 0000 0000 0000",
        "19## 19## 20## 20##",
        "## ## ## ## ## ## ## ## ##",
        "# # # # # # # #",
        "N#",
        "N###",
        "20##-0N-1#",
        "0N/0N/20##",
        "0N.0N.20##",
        "20##-0N-1# 1#:3#:4#",
        "1#:3#:4#",
        "0.#########",
        "+N#.## ##",
        "N######### bytes",
        "N############ ms",
        "$N## ### ###",
        "978-0-###-#####-#",
        "#.#.#.#.#",
        "N##.N##.4##.9##",
        "1#.#.####.###",
        "1.3.6.1.#.#.###",
        "HHHHHHHH-0###-4###-####-############",
        "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
        "XXXX at XXXXX.py",
        "XXXXX at XXXXXX.E",
        "XXXX at #.##",
        "XXX at XXXXX.XXXXX",
        "XXXXX @ #.##",
        "XXXX@#.#.#",
    ),
}
_ALPHABETS = {
    "#": "0123456789",
    "N": "23456789",
    "X": "abcdefghijklmnopqrstuvwxyz",
    "H": "0123456789abcdef",
}


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 6000, sample_size: int = 500
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` and ground-truth ``spans`` for ``train_pii_model``.

    Each text has two random values, adjacent or separated, each optionally preceded by a context keyword. They are
    inserted into a passage from one of ``sample_size`` documents, stripped of digits and at signs. The output does not
    depend on partitioning. Null texts are skipped, and with empty input the values have no surrounding passage.
    """
    start = (
        f"1 + int(pmod(xxhash64(text), greatest(length(text) - {PASSAGE_LENGTH}, 1)))"
    )
    passages = docs.filter("text IS NOT NULL").selectExpr(
        f"substring(text, {start}, {PASSAGE_LENGTH}) AS passage"
    )
    sort_keys = [F.xxhash64("passage"), "passage"]
    passages = top_rows(passages, sort_keys, sample_size, "host")
    df = docs.sparkSession.range(num_examples).withColumn(
        "host", F.expr(f"int(1 + id % {sample_size})")
    )
    df = df.join(F.broadcast(passages), "host", "left")

    cleaned = "regexp_replace(coalesce(passage, ''), '[0-9@]', '')"
    part_len = PASSAGE_LENGTH // 3
    separator = f"if({_draw('-1', 3)} = 0, ' ', concat(' ', substring({cleaned}, {part_len}, {part_len}), ' ', pair[1].cue))"
    prefixes = (
        f"array(concat(left({cleaned}, {part_len}), ' ', pair[0].cue), {separator})"
    )
    suffix = f"concat({_random_choice_sql('-2', ['', '.', ',', ')'])}, ' ', right({cleaned}, {part_len}))"
    starts = (
        "array(length(leads[0]), length(concat(leads[0], pair[0].value, leads[1])))"
    )
    span = "named_struct('kind', one.kind, 'start', start, 'end', start + length(one.value))"
    example = f"""named_struct(
        'text', concat(leads[0], pair[0].value, leads[1], pair[1].value, {suffix}),
        'spans', filter(zip_with(pair, {starts}, (one, start) -> {span}), span -> span.kind != 'other'))"""
    example_expr = let(
        "pair",
        f"transform(array(0, 1), side -> {_random_pii_value_sql()})",
        let("leads", prefixes, example),
    )
    return df.selectExpr(f"inline(array({example_expr}))")


def _draw(salt: str, num_choices: int | str) -> str:
    return f"int(pmod(xxhash64(id, {salt}), {num_choices}))"


def _random_choice_sql(salt: str, options: list[str]) -> str:
    return f"split({sql_text('|'.join(options))}, '[|]')[{_draw(salt, len(options))}]"


def _random_pii_value_sql() -> str:
    """Return SQL for a random struct of ``kind``, ``value`` and ``cue``, a keyword prefix left empty half the time."""
    kinds = [*FORMATS, "other", "other"]
    format_cases = " ".join(
        f"WHEN '{kind}' THEN {_random_choice_sql('side, -2', list(formats))}"
        for kind, formats in FORMATS.items()
    )
    keywords_by_kind = (CONTEXT_KEYWORDS | {"other": NON_PII_KEYWORDS}).items()
    keyword_cases = " ".join(
        f"WHEN '{kind}' THEN {_random_choice_sql('side, -3', words.split())}"
        for kind, words in keywords_by_kind
    )
    separator = _random_choice_sql("side, -5", [" ", ": ", " is ", " no. "])
    cue = f"if({_draw('side, -4', 2)} = 0, '', CASE kind {keyword_cases} END || {separator})"

    symbols = {
        symbol: _random_choice_sql("side, at", list(alphabet))
        for symbol, alphabet in _ALPHABETS.items()
    }
    symbols |= {
        "O": f"string({_draw('side, at', 256)})",
        "E": _random_choice_sql("side, at", ["com", "org", "net", "de", "fr"]),
    }
    symbol_cases = " ".join(
        f"WHEN '{symbol}' THEN {replacement}" for symbol, replacement in symbols.items()
    )
    substituted = f"transform(split(CASE kind {format_cases} END, ''), (symbol, at) -> CASE symbol {symbol_cases} ELSE symbol END)"
    luhn_candidates = (
        "transform(sequence(0, 9), check -> replace(body, 'L', string(check)))"
    )
    with_check_digit = f"if(contains(body, 'L'), filter({luhn_candidates}, number -> {passes_luhn(extract_digits('number'))})[0], body)"
    value = let("body", f"array_join({substituted}, '')", with_check_digit)
    return let(
        "kind",
        _random_choice_sql("side, -1", kinds),
        f"named_struct('kind', kind, 'value', {value}, 'cue', {cue})",
    )
