import random

import numpy as np

from clickscope.llm.suffixes import common_prefixes, suffix_array


def test_equals_sorting_all_suffixes():
    rng = random.Random(5)
    texts = [b"", b"a", b"\0" * 30, b"banana", b"ab" * 40, b"\0\0a\0\0" * 9]
    for _ in range(300):
        part = bytes(rng.choices(rng.choice([b"ab", b"\0\1", b"abcdefgh", bytes(range(256))]), k=rng.randrange(60)))
        texts.append(part + bytes(rng.choices(b"ab\0", k=rng.randrange(20))) + part * rng.randrange(3))
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        plain = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == plain
        shared = [0] + [next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b))
                        for a, b in zip(plain, plain[1:])]
        assert common_prefixes(data, order).tolist() == shared[:len(text)]
