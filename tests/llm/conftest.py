"""Default vocabulary fixture and an independent reference encoder built on tiktoken."""

import pytest
import tiktoken

from echofall.llm.bpe import Vocabulary


def make_reference_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.pieces)}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
