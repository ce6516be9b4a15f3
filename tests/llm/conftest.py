import random

import pytest

from playbill.llm.workers import share_package

WORDS = "amber birch cedar delta ember fjord glade heron islet jetty knoll larch maple north ocean pearl".split()


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    share_package(spark)


@pytest.fixture()
def prose():
    """Makes up sentences of random words: prose(seed, number of words)."""

    def make(seed, words):
        draw = random.Random(seed)
        return " ".join(draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(words))

    return make
