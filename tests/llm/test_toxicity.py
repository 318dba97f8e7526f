"""Memory that the toxicity network takes."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa

from petroledger.llm.batches import kept_in_worker
from petroledger.llm.toxicity import INPUTS, WINDOW, ToxicityModel, scored_batches


def test_many_windows_take_no_more_memory_than_few():
    rng = np.random.default_rng(4)
    inputs = rng.normal(size=(500, INPUTS)).astype(np.float32)
    windows = rng.integers(0, 500, (40_000, WINDOW))
    model = ToxicityModel()
    tracemalloc.start()
    logits = model.window_logits(inputs, windows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert np.allclose(logits[-50:], model.window_logits(inputs, windows[-50:]), atol=1e-5)


def test_scoring_frees_what_an_earlier_stage_kept():
    class Encoder:
        """Stands for a tokenizer that packing has left in the worker."""

    kept = weakref.ref(kept_in_worker("encoder", Encoder))
    assert kept() is kept_in_worker("encoder", Encoder)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["made up for the test", None]})
    (scored,) = scored_batches(iter([batch]), ToxicityModel())
    assert scored["doc_id"].to_pylist() == [1, 2] and kept() is None
