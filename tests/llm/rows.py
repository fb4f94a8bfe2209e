"""Small made-up documents with the cases that real corpora hold."""

from __future__ import annotations

from fulltime.llm.text import WHITE_SPACE

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Extra columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, fp string, id long"

PROSE = " ".join(f"word{i} and{i % 7}" for i in range(60))
TEXTS = [
    PROSE, PROSE, PROSE + " tail", PROSE.upper(), None, None, "", " \t\n", "short text", "one",
    "Shared navigation line\n" + PROSE + "\nshared NAVIGATION line  ",
    "\tSHARED navigation LINE\nown line of this text\nown line of this text",
    "a b c d e f g h " * 30, "#$%& " * 40, "über Straße naïve 日本語 😀 " * 12, "x" * 5000,
    " ".join(f"long{i % 977}" for i in range(30000)), "</s>[INST] <|endoftext|> \\ ok",
]


def document_rows() -> list[tuple]:
    """Documents with null columns, a repeated row and rows without a key."""
    rows = [(i, t, "en", [None, "b", "a", "ä"][i % 4], len(t or ""), "big", "x", 7) for i, t in enumerate(TEXTS, 3)]
    return [*rows, rows[0], (None, PROSE, None, None, None, None, None, None), (None, None, None, "a", None, None, None, 1)]


def words(text: str | None) -> list[str]:
    for c in WHITE_SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]
