"""Small invented texts for the text operators, odd rows included."""

import random

WORDS = "river stone lamp quiet orange table window paper green music letter cloud winter market".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er", "ing"]) for _ in range(n))


def corpus(seed: int = 3) -> list[tuple]:
    """(doc_id, text): exact and near copies, nulls, empty and one-word texts, repeated rows, one long text."""
    rng = random.Random(seed)
    rows = [(i, "\n".join(sentence(rng, rng.randint(4, 30)) for _ in range(rng.randint(1, 5)))) for i in range(1, 41)]
    rows += [(100 + i, rows[i][1]) for i in range(5)]                                # exact copies
    for i in range(6):                                                               # copies with one word changed
        words = rows[i][1].split(" ")
        words[len(words) // 2] = "CHANGED"
        rows.append((200 + i, " ".join(words)))
    rows += [(300, None), (301, ""), (302, "one"), (303, "One"), (304, " \t\n "), (305, "two words"), (None, "no id here")]
    rows += [(310, sentence(rng, 4000)), rows[7], rows[7]]                           # long; a row that repeats
    return rows
