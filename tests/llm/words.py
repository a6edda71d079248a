"""Made-up prose for tests: random words from a seeded generator."""

import random


def prose(seed: int, n: int = 120, per_line: int = 0) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)]
    if per_line:
        return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n, per_line))
    return " ".join(words)


def edited(text: str, seed: int, edits: int) -> str:
    """``text`` with ``edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"edit{rng.randint(0, 10**9)}"
    return " ".join(words)
