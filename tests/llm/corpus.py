"""Small made-up document tables with the odd rows that operators must take."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n_removed string"


def texts(count: int, words: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(400)]
    return [" ".join(rnd.choice(vocabulary) for _ in range(words)) for _ in range(count)]


def odd_documents(spark):
    """Copies, near copies, shared passages, nulls, empty and short texts, repeated rows and ids, a clashing column."""
    base = texts(6, 90, 1)
    near = base[0].replace(base[0].split()[5], "changed", 1)
    passage = " ".join(base[1].split()[10:45])
    found = [
        *enumerate(base),
        (6, base[0]),
        (7, near),
        (8, base[2].split(" ", 1)[0] + "\n" + passage + "\n\tand more"),
        (9, None),
        (10, ""),
        (11, " \n\t "),
        (12, "two words"),
        (13, "Two  Words"),
        (14, "ab " * 60),
        (15, "naïve   ÀB\u0085c 中文 <|endoftext|> don't STOP " * 5),
        (16, "x" * 40_000),
        (3, base[3]),
        (4, base[5]),
        (None, base[5]),
        (None, None),
    ]
    rows = [(i, text, "en" if (i or 0) % 2 else None, "made up", len(text or ""), "kept") for i, text in found]
    return spark.createDataFrame(rows, DOCUMENTS)


def pairs(df):
    """(doc_id, text) of every row."""
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
