"""The byte model keeps exact counts for every context."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc

from petroledger.llm import lm_scoring
from petroledger.llm.context_mixing import ORDERS, ContextMixer


def test_no_two_contexts_share_counts(spark):
    # Random letters, made up for the test: nearly every long context is distinct.
    letters = np.random.default_rng(5).integers(97, 123, 60_000).astype(np.uint8).tobytes().decode()
    texts = [letters[at : at + 600] for at in range(0, len(letters), 600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    after, grams = Counter(), Counter()
    for text in texts:
        padded = bytes(5) + text.encode()
        for at in range(5, len(padded)):
            grams[int.from_bytes(padded[at - 5 : at + 1], "big")] += 1
            for order in ORDERS:
                for bits in range(9):
                    after[padded[at - order : at], bits, padded[at] >> 8 - bits] += 1
    rows = lm_scoring.context_counts(lm_scoring.gram_counts(docs)).toArrow()
    seen = lm_scoring._unpacked(rows["seen"], len(ORDERS)).tolist()
    assert dict(zip(rows["gram"].to_pylist(), rows["n"].to_pylist())) == grams
    for gram, counts in zip(rows["gram"].to_pylist(), seen):
        raw = gram.to_bytes(6, "big")
        for order, own in zip(ORDERS, counts):
            assert own == [after[raw[5 - order : 5], bits, raw[5] >> 8 - bits] for bits in range(9)]


def test_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None), (None, "")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, docs.limit(0)).collect()}
    assert found[1] < 0 and found[2] == found[None] == 0


def test_a_task_learns_from_its_grams_in_portions(spark, monkeypatch):
    """Learning holds a few grams at a time, also if a task reads many files at once."""
    letters = np.random.default_rng(6).integers(97, 103, 30_000).astype(np.uint8).tobytes()
    docs = spark.createDataFrame([(1, letters.decode())], "doc_id long, text string")
    rows = lm_scoring.context_counts(lm_scoring.gram_counts(docs)).toArrow().combine_chunks()

    class OneTask:
        """Stands for a table that one task reads as a whole."""

        def where(self, _):
            return self

        def mapInArrow(self, learn, _):
            self.found = [r for b in learn(iter(rows.to_batches(1000))) for r in b.to_pylist()]
            return self

        def collect(self):
            return self.found

    sizes = []
    learn_weights = ContextMixer.learn_weights

    def noted(self, grams, *rest):
        sizes.append(len(grams))
        learn_weights(self, grams, *rest)

    monkeypatch.setattr(ContextMixer, "learn_weights", noted)
    monkeypatch.setattr(lm_scoring, "GRAMS_LEARNED_AT_ONCE", 2000, raising=False)
    mixer = lm_scoring.fit_mixer(OneTask())
    assert sum(sizes) == rows.num_rows and max(sizes) < 4000
    assert mixer.refined[0].sum() == pc.sum(rows["n"]).as_py()


def test_context_counts_are_never_stored(spark, monkeypatch):
    """They take many times the room of the strings they belong to."""
    docs = spark.createDataFrame([(1, "made up for the test"), (2, "test"), (3, None)], "doc_id long, text string")
    columns = []
    stored = lm_scoring.stored

    def noted(df, name):
        columns.extend(df.columns)
        return stored(df, name)

    monkeypatch.setattr(lm_scoring, "stored", noted)
    assert lm_scoring.score_texts(docs, docs.where("doc_id = 1")).count() == 3
    assert "gram" in columns and "seen" not in columns
