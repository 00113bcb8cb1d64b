"""Small made-up documents with odd rows, for all operators on documents."""

import random

COLUMNS = (
    "doc_id long, text string, source string, n_words string, size string, taken string, toxicity string, kept string, "
    "items string, score string, text_key string, component_id string, n_tokens string, n_chars long, s string, d string"
)


def sentence(seed, words=60, letters="abcdefghijklmnopqrstuvwxyz"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 8))) for _ in range(words))


def frame(spark, rows):
    """Rows of (doc_id, text, source); all other columns bear names that results use."""
    return spark.createDataFrame([(*row, *["own"] * 10, 1, "own", "own") for row in rows], COLUMNS)


def odd_rows():
    base = sentence(1, 80)
    near = base.split()
    near[40] = "changed"
    return [
        (1, base, "a"),
        (2, " ".join(near), "a"),
        (3, base, "b"),
        (3, base, "b"),  # a repeated row
        (4, None, "b"),
        (5, "", None),
        (6, " \n\t ", None),
        (7, "One two", "a"),
        (8, "one TWO", "c"),
        (None, sentence(2), "a"),
        (None, None, None),
        (9, "é" * 50 + " ß\n" + sentence(3, 20_000), "a"),
        (10, "word " * 300, "c"),
        (11, sentence(4) + "\n" + sentence(4), "c"),
    ]
