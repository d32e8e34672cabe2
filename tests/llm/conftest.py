"""Small documents that hold every odd case, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, part string, nth long, doc string, runs string,"
          " rank long, slot long, set_key string, text_key long, lines_removed string, findings string, accepted string")


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "tu", "re", "so", "ne"]) for _ in range(3)) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: NULLs, blanks, copies, near copies, repeated rows and lines, and a very long text."""
    base, run = sentence(1, 120), "\n".join(sentence(s, 9) for s in (2, 3, 4))
    near = base.split()
    near[60] = "changed"
    return [
        (1, None), (2, ""), (3, " \n\t\n"), (4, base), (5, base.upper()), (6, " ".join(near)), (None, base), (7, "one"), (8, "One"),
        (9, f"intro line\n{run}\nthe end"), (10, f"other\n\n{run}\nshort"), (11, run), (11, run), (12, f"{run}\nmiddle\n{run}"),
        (13, "\n".join(sentence(100 + i, 12) for i in range(900))), (14, "é漢字 😀 " + sentence(9, 30)), (None, None),
        (15, " ".join(near[:60] + ["again"] + near[61:])), (16, sentence(5, 40)), (16, sentence(6, 40)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en" if n % 3 else None, None if n % 4 == 0 else f"s{n % 3}", len(t) if t else None, *(["x", 1, "x", "x", 1, 1, "x", 1, "x",
             "x", "x"] if n % 2 else [None] * 11)) for n, (i, t) in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
