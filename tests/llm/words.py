"""Invented prose for the tests: words of random syllables."""

import random

SYLLABLES = {"xa": "ka lo mi ter san".split(), "yb": "über ich sch lein ge".split(), "zc": "tion eau oi pré les".split()}


def prose(seed: int, n: int, lang: str = "xa", per_line: int = 9) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + per_line]) + "." for i in range(0, n, per_line))
