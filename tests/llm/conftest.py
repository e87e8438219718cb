import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "to", "vi") for b in ("ba", "den", "fos", "gul", "him", "jas", "kel", "mor")]


def prose(seed, n):
    """Made-up text of ``n`` words in short sentences."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, blanks, a long text, repeated rows and ids."""
    shared, base = prose("shared", 70), prose("base", 120)
    rows = [
        (1, base, "xx", "a"), (2, base, "xx", "a"), (3, base.replace(base.split()[60], "zzz", 1), "xx", "b"),
        (4, prose(4, 40) + "\n" + shared + " " + prose(5, 40), "xx", "b"), (5, shared + "  " + prose(6, 30), None, "b"),
        (6, None, None, None), (7, "", "xx", "a"), (8, " \t\n ", "xx", "a"), (9, "two words", "xx", "c"),
        (10, prose(10, 20_000), "xx", "a"), (11, "again " * 130, "xx", "c"), (11, "again " * 130, "xx", "c"),
        (12, prose(12, 60), "xx", "a"), (12, prose(13, 60), "xx", "a"), (None, base, "xx", None), (None, prose(14, 60), "xx", "a"),
    ]
    docs = spark.createDataFrame([(*r, i, f"k{i}") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, size int, key string")
    return docs.repartition(3)
