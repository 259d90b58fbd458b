import random

import pytest


@pytest.fixture(scope="session")
def words():
    """Made-up words with a skewed use, so that texts share some and differ in others."""
    rng = random.Random(7)
    stock = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 9))) for _ in range(800)]
    return lambda n, seed: random.Random(seed).choices(stock, weights=[1 / (i + 3) for i in range(len(stock))], k=n)
