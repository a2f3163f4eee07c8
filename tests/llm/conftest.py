import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus with nulls in every column, duplicate rows and duplicate keys."""
    rng = random.Random(5)
    benchmark_text = random_prose(rng, 14)
    shared_text = random_prose(rng, 40)
    documents = [(doc_id, text, "en") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    documents += [(50, shared_text, "de")] * 2 + [
        (51, shared_text, None),
        (None, shared_text, "de"),
        (None, None, None),
    ]
    documents += [
        (52, f"{shared_text} {benchmark_text}", "en"),
        (52, random_prose(rng, 30), "de"),
        (-1, "Two words", "en"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=documents,
        labels=[
            (4, 0),
            (50, 1),
            (50, 1),
            (51, 0),
            (51, 1),
            (52, None),
            (None, 1),
            (999, 1),
            (0, 0),
            (13, 7),
        ],
        benchmark=[
            (1, benchmark_text),
            (1, benchmark_text),
            (10, benchmark_text.upper()),
            (2, None),
            (3, "?!"),
            (None, "two WORDS"),
        ],
        pages=[(1, None, None), (None, "u", ""), (2, "u", "<p>x"), (2, "u", "<p>x")],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["odd_corpus", "sample_dir", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
