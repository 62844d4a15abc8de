"""Documents made up for the tests, with odd rows."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, block string, item string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ra", "vel", "dom", "pi")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(seed: int = 1) -> list[tuple]:
    """Texts with copies, shared passages and small edits. The last three columns clash with names inside the library."""
    rng = random.Random(seed)
    shared = sentence(rng, 40)
    texts = [None, "", " \n\t ", "one", "one", "ONE two", "ß é 日本", "a" * 300, "a" * 300, " " * 120]
    for i in range(50):
        own = sentence(rng, rng.randint(1, 90))
        texts.append(own + "\n" + shared + "\n" + sentence(rng, 9) if i % 3 == 0 else own)
    base = sentence(rng, 120)
    for i in range(12):
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[12], texts[12].replace(" ", "  \t"), sentence(rng, 20000)]
    return [(i, t, None if i % 7 == 0 else "ab"[i % 2], None if i % 9 == 0 else f"s{i % 3}", None, -1, "x", None)
            for i, t in enumerate(texts)]


def words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups(ids, links) -> dict:
    """The smallest id that each id is connected to."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
