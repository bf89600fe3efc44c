import math
import random

import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, mutate_text, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case corpus with nulls, empty and very long texts, duplicates, ties and extreme IDs."""
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    base_text = generate_text(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_text(rng, long_text, 50),
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n "),
    ]
    texts += [
        "Under the MIT-License; CC BY-NC, cc by nc-sa",
        "apache license version 2é",
        "Apache License\nVersion 2",
    ]
    rows = [
        (i * 7 - 40, text, rng.choice(["xx", "yy", None]))
        for i, text in enumerate(texts)
    ]
    rows += [
        (2**63 - 1, base_text, None),
        (-(2**63), mutate_text(rng, base_text, 1), "xx"),
    ]

    vectors = [
        (i * 10 - 100, [rng.uniform(-1, 1) for _ in range(3)]) for i in range(30)
    ]
    vectors += [(400 + i * 10, [0.5, -0.25, 0.0]) for i in range(30)]
    edge_case_vectors = [
        None,
        [None, 1.0, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
        [0.0] * 3,
    ]
    vectors += [(1_000 + i * 20, vector) for i, vector in enumerate(edge_case_vectors)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows, vectors)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
