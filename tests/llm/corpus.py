"""Small documents for the tests: copies, repeats, and rows that are odd in every column."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(None, None, None, None, None), (7000, None, "en", None, 0), (7001, "", "en", "b", 0), (7002, " \t\n\x0b\f\r ", None, "b", 7),
       (7003, "one", "en", "a", 3), (7003, "one", "en", "a", 3), (7004, "É x  y\nZ", "fr", "ä", 9), (7005, "same same " * 400, "en", "a", 4000)]


def documents() -> list[tuple]:
    """About 80 invented texts; some are copies, some share passages."""
    draw = random.Random(5)
    names = [f"{a}{b}" for a in ("ba", "Co", "du", "fi", "gé", "ho") for b in ("la", "mer", "nox", "pi.", "ra", "st,")]

    def text(n):
        return " ".join(draw.choice(names) for _ in range(n))

    shared = text(50)
    rows = [(i, text(draw.randint(1, 160)), "en", f"s{i % 4}", 0) for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "s0", 0) for i in range(8)]
    rows += [(200 + i, f"{text(5 * i)}\n{shared} {text(9)}", "fr", "s1", 0) for i in range(9)]
    return rows + ODD
