"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from plantseries.llm.common import components, skew
from plantseries.llm.common.tokens import get_vocabulary_path
from plantseries.llm.jobs import WORD_VOCABULARY


@pytest.fixture
def as_if_huge(monkeypatch, without_broadcasts):
    """Lower the size thresholds to force the join strategies used for a very large corpus."""
    monkeypatch.setattr(skew, "HOT_GROUPS", 4)
    monkeypatch.setattr(components, "FOREST_LINKS", 4)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that results must be merged across tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes reference token IDs by calling the tokenizer on the full text."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(WORD_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
