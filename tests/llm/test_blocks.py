import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkwake.llm.blocks import Blocks
from linkwake.llm.words import split_words
from tests.llm.corpora import documents, random_words


@pytest.mark.parametrize(
    "blocks", [Blocks(7), Blocks(23, group_size=4)], ids=["direct", "relayed"]
)
def test_every_block_receives_global_counts(spark, blocks):
    def compute_fingerprints(block):
        words = split_words(block["text"])
        return words.fingerprints(np.arange(len(words.starts)), 1)

    def attach_counts(block, lookup_counts):
        words = " ".join(block["text"].to_pylist()).split()
        return pa.table(
            {
                "word": pa.array(words, pa.string()),
                "count": lookup_counts(compute_fingerprints(block))[1],
            }
        )

    rng = random.Random(13)
    texts = [" ".join(["common", *random_words(rng, 20, "ab")]) for _ in range(40)] + [
        ""
    ]
    expected_counts = Counter(" ".join(texts).split())
    docs = documents(spark, [*enumerate(texts), (None, "common")])
    actual = blocks.apply_with_counts(
        docs, compute_fingerprints, attach_counts, "word STRING, count BIGINT"
    ).collect()
    assert Counter(actual) == {pair: pair[1] for pair in expected_counts.items()}
