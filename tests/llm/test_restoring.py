"""The likeliest reading of a noisy word against all of its readings."""

import random

import numpy as np
import pytest

from bookpulse.llm.toxicity import _CODE, KEPT_SIGN, REPETITION, STANDS_FOR, SUBSTITUTION, restore


def readings(word: str, triples: np.ndarray, letters: str = "", value: float = 0.0, last: tuple[int, int] = (0, 0)):
    """Every way to read a word, with its score."""
    if not word:
        yield value + float(triples[*last, 0]), letters
        return
    own = KEPT_SIGN if word[0] in STANDS_FOR else 0.0
    for letter, cost in [(word[0], own), *((x, SUBSTITUTION) for x in STANDS_FOR.get(word[0], ""))]:
        code = int(_CODE[ord(letter)])
        yield from readings(word[1:], triples, letters + letter, value + float(triples[*last, code]) - cost, (last[1], code))
        if code and code == last[1]:
            yield from readings(word[1:], triples, letters, value - REPETITION - cost, last)


@pytest.mark.parametrize("seed", range(5))
def test_no_reading_is_likelier(seed):
    draw = random.Random(seed)
    triples = np.log(np.random.default_rng(seed).dirichlet(np.full(64, 0.1), (64, 64)) + 1e-6).astype(np.float32)
    for _ in range(60):
        word = "".join(draw.choices("aab1l0o$s|é-", k=draw.randint(1, 8)))
        best = max(readings(word, triples))
        found = [score for score, letters in readings(word, triples) if letters == restore(word, triples)]
        assert max(found) == pytest.approx(best[0], abs=1e-4), word
