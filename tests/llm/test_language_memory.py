"""Memory for telling the languages of many texts at once."""

import tracemalloc

import numpy as np
import pyarrow as pa

from keyflow.llm.language_id import SLOT_BITS, _languages_of


def test_memory_does_not_grow_with_the_texts_of_a_batch():
    table = np.log(np.random.default_rng(5).random((2, 1 << SLOT_BITS))).astype(np.float32)

    def peak(rows):
        texts = pa.array(["the river and the stone " * 80] * rows + ["12 ×÷ 34", None])
        tracemalloc.start()
        found, _, _ = _languages_of(texts, ["de", "en"], table)
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found[-2:] == ["und", "und"] and "und" not in found[:-2]
        return used

    assert peak(8_000) < peak(1_000) + 8_000_000  # 13 MB more text
