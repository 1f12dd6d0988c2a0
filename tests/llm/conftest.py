"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, size string, part int"


def prose(seed: int, n: int) -> str:
    """Words drawn from a made-up vocabulary."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["ka", "lo", "mi"]) * rng.randint(1, 3) + rng.choice(["st", "r", "né", "."]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Empty, null, white, very long, repeated and nearly repeated texts."""
    long = prose(1, 30_000)
    base = prose(2, 200).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (0, 90, 199)]
    odd = [None, "", "  \n\t", "a", "A b", "x▁ y z <|endoftext|> don't ~ 'Tis", "\U0001f600 中文 ₿  é", long, long, " ".join(base), "\n".join(base), *near]
    return dict(enumerate([*odd, *(prose(k, k % 90 + 1) for k in range(10, 70))]))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the jobs also use."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "own", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
