"""Small invented documents, odd ones included, and plain versions of the word rules."""

from __future__ import annotations

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORDS.findall(text or "")


def documents():
    """(id, text): prose with copies, near copies, shared lines and passages, then nulls, empties and repeats."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(400)]
    prose = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    shared, line = prose(45), " ".join(prose(6))
    rows = []
    for k in range(40):
        text = prose(pick.randint(1, 150))
        if k % 4 == 0:
            text[len(text) // 2 : len(text) // 2] = shared[k % 9 :]
        rows.append((k, " ".join(text[:30]) + "\n" + (line.upper() + " \t\n" if k % 5 == 0 else "") + " ".join(text[30:32]) + " " + " ".join(text[32:])))
    for k in range(8):  # near copies of one document, and exact ones
        changed = rows[3][1].split(" ")
        changed[k % len(changed)] = "changed"
        rows += [(40 + k, " ".join(changed)), (60 + k, rows[7][1])]
    long_text = " ".join(prose(30_000))
    return [*rows, (80, None), (81, ""), (82, " \n\t "), (83, "one"), (84, "one two"), (85, long_text), (86, "\n\n"), (5, rows[5][1])]
