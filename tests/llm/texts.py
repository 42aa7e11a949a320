"""Small made-up texts with copies, shared passages, odd white space, nulls and ties."""

from __future__ import annotations

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def made_up(count: int = 120, seed: int = 3) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ß", "Ab", "the", "x.", "日本"]

    def prose(size):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", "\t "]) for _ in range(size))

    passage, texts = prose(30), []
    for i in range(count):
        text = prose(rng.choice([3, 20, 60, 200]))
        if i % 7 == 1:
            text += passage
        if i % 9 == 2 and texts[-1]:
            text = texts[-1]
        if i % 9 == 4 and texts[-2]:
            words = texts[-2].split(" ")
            words[len(words) // 2] = "changed"
            text = " ".join(words)
        texts.append(text)
    texts[5], texts[6], texts[7], texts[8] = None, "", " \n\t", "one"
    texts[9] = "again and again " * 3000  # long, of few different words
    return [(i * 3 - 20, text) for i, text in enumerate(texts)]


def frame(spark, texts):
    """Documents over several partitions, with extra columns whose names the operators might use themselves."""
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "x", 7) for i, t in texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, size string, id int").repartition(3)
