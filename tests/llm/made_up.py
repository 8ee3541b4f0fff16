"""Synthetic texts and tables for the tests."""

import random

from slipwatch.session import create_local_df

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = [
    "row",
    "key",
    "spans",
    "fingerprint",
    "count",
    "group",
    "learn",
    "draw",
    "score",
]


def generate_prose(n_words, seed):
    """Generate sentences of synthetic words mixed with real stop words."""
    rng = random.Random(seed)

    def generate_word(position):
        if position % 3 == 0:
            return rng.choice(["the", "of", "and"])
        word = "".join(
            rng.choices(["ka", "lo", "mé", "ni", "sta", "ur", "vo", "ther"], k=3)
        )
        return word + "." * (position % 12 == 11)

    return " ".join(map(generate_word, range(n_words)))


def edge_case_documents():
    """Return null, empty, short, long, duplicate and irregularly spaced texts with unique IDs."""
    passage = generate_prose(60, "passage")
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "Two WORDS",
        "two words",
        "ÉCOLE École école İ ß ΣΑΣ a b c d \x1c é 😀 中文 \x00 ~ a~b it's 123",
        "<|endoftext|> # a * b $ c % d & e | f <g>",
        "same line\nother\nsame line\n \n \nsame line\r\nsame line",
        "word " * 200,
        generate_prose(12_000, "long"),
        generate_prose(400, "copied"),
        generate_prose(400, "copied"),
        generate_prose(400, "copied").replace(" ", " \n\t") + " more",
        f"{generate_prose(50, 1)} {passage}\n{generate_prose(33, 2)}",
        f"  {generate_prose(7, 3)}\n{passage} ",
        f"{generate_prose(45, 4)} between {generate_prose(45, 4)}",
        *(
            generate_prose(n_words, n_words)
            for n_words in (8, 9, 19, 20, 34, 35, 36, 300)
        ),
    ]
    return list(enumerate(texts, start=-2))


def rows_with_edge_case_ids():
    """Return duplicate rows, one ID with two different texts, and rows with null IDs."""
    first, second, third, fourth = (generate_prose(80, seed) for seed in "abcd")
    return [
        (1, first),
        (1, first),
        (2, second),
        (2, third),
        (None, fourth),
        (None, None),
    ]


def documents(spark, rows):
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))
