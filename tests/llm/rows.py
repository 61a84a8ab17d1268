"""Made-up documents with odd rows, and a helper that names columns."""

from __future__ import annotations

WORDS = "alder birch cedar elder fir hazel juniper larch maple oak pine rowan spruce willow yew".split()


def prose(seed: int, n: int) -> str:
    """``n`` made-up words in sentences of twelve."""
    words = [f"{WORDS[(seed * 7 + i * i) % 15]}{(seed * 31 + i) % 97}" for i in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n, 12))


# A null text, an empty one, blanks only, one word, exact and near copies, and a very long text.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    prose(1, 300),
    prose(1, 300),
    prose(1, 300).upper(),
    prose(1, 300) + " and a few more",
    prose(2, 300),
    prose(3, 20_000),
    "é " * 30 + "ÀB c, don't <|endoftext|> 12",
]


def documents(spark, texts=TEXTS):
    """Documents with columns named like those that operators make."""
    rows = [(i, t, [None, "b", "a"][i % 3], len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, kept string, size int")
