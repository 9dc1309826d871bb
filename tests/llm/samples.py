"""Synthetic texts and tables for the corpus operator tests."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ma mi mu",
    "lo": "lö ber gen sch ung ach ein ver zü rst",
    "ре": "ре до ми фа соль ля си ви жу ша",
}


def prose(seed: int, words: int, language: str = "ka") -> str:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "two  WORDS",
    "12 345 !!!",
    "nul\x00 unit\x1fseparator no break É é İ ß 漢字 🙂 é J̌ <|endoftext|> <|ENDOFTEXT|> it's 'S",
    "x" * 9000,
    "again " * 3000,
    prose(0, 40_000),
]
EDGE_CASE_DOCS = list(enumerate(EDGE_CASE_TEXTS, 1000))


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with those an operator creates."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))
