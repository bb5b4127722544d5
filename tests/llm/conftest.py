from __future__ import annotations

import random

import pytest

from facetloom.llm.lattice import Vocabulary


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
