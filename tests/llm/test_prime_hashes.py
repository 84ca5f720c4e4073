"""Hashes modulo primes keep regular stretches apart and find equal ones."""

import numpy as np

from runscope.llm.text_bytes import PrefixHashes, PrimeHashes


def test_regular_stretches_that_powers_of_two_confuse_are_told_apart():
    word = b"a"
    for _ in range(11):  # each half is followed by its mirror image
        word += word.translate(bytes.maketrans(b"ab", b"ba"))
    mirrored = word.translate(bytes.maketrans(b"ab", b"ba"))
    data = np.frombuffer(word + b"." + mirrored + b"." + word, np.uint8)
    starts = np.arange(3) * (len(word) + 1)
    one, other, again = PrefixHashes(data).of(starts, starts + len(word))
    assert one == other == again
    one, other, again = PrimeHashes(data).of(starts, starts + len(word))
    assert one == again != other
