"""The pattern that finds dictionary names in unsegmented text."""

from __future__ import annotations

import random
import re

from relgraph.operators.mentions import trie_pattern


def test_a_position_takes_few_tests_among_scattered_first_characters():
    random.seed(15)
    letters = random.sample([chr(c) for c in range(0x4E00, 0x9FA5)], 300) + ["a", "-", "]", "\U00020000"]
    names = {"".join(random.choices(letters, k=random.randint(1, 4))) for _ in range(900)} | set(letters[-4:])
    pattern = trie_pattern(names)
    branches, most = [1], 1
    for c in pattern:
        if c == "(":
            branches.append(1)
        elif c == ")":
            branches.pop()
        elif c == "|":
            branches[-1] += 1
            most = max(most, branches[-1])
    assert most <= 3
    assert all(len(c) <= 2 * len(r"\x{20000}") + 1 for c in re.findall(r"\[([^]]*)\]", pattern))

    text, at, longest_first = "".join(random.choices([*letters, "x"], k=5000)), 0, []
    while at < len(text):
        name = next((text[at:at + n] for n in (4, 3, 2, 1) if text[at:at + n] in names), None)
        longest_first += [name] if name else []
        at += len(name or "x")
    same = re.sub(r"\\x\{(\w+)\}", lambda m: "\\U" + m[1].zfill(8), pattern)
    assert [m[0] for m in re.finditer(same, text)] == longest_first
