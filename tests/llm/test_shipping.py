"""Tests that serialized task code runs on executors without the library installed. All texts are synthetic."""

from __future__ import annotations

import pickle
import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from barsignals import runtime
from barsignals.llm.encoding import Vocabulary
from barsignals.llm.importance import ImportanceSampler
from barsignals.llm.jaccard import JaccardJoin
from barsignals.llm.packing import SequencePacker
from barsignals.llm.queries import PACKING_TOKENIZER

WORKER_SCRIPT = """
import pickle, sys
sys.modules["barsignals"] = None
pickle.dump(pickle.load(sys.stdin.buffer)(), sys.stdout.buffer)
"""


def run_on_isolated_worker(task):
    """Run ``task`` in a subprocess that can't import the library and return its result."""
    serialized_task = cloudpickle.dumps(task)
    return pickle.loads(
        subprocess.check_output(
            [sys.executable, "-c", WORKER_SCRIPT], input=serialized_task, timeout=120
        )
    )


def test_runtime_module_is_pickled_by_value():
    assert (
        run_on_isolated_worker(lambda: runtime.CHECKPOINT_DIR_CONF)
        == "spark.checkpoint.dir"
    )


def test_sampler_counts_features_on_isolated_worker():
    sampler = ImportanceSampler()
    batch = pa.record_batch({"target": [True, False], "text": ["a b", "c d e"]})
    [counts_batch] = run_on_isolated_worker(lambda: list(sampler._count([batch])))
    raw_counts, target_counts = np.split(
        np.frombuffer(b"".join(counts_batch["counts"].to_pylist()), np.int64), 2
    )
    assert (raw_counts.sum(), target_counts.sum()) == (10, 4)


def test_packer_and_vocabulary_are_available_on_executors(spark):
    docs_df = runtime.create_local_df(
        spark, [(7, "web", None)], "doc_id long, source string, text string"
    )
    [piece] = (
        SequencePacker(Vocabulary.load(spark, PACKING_TOKENIZER))
        .pieces(docs_df)
        .collect()
    )
    assert (piece.doc_id, piece.offset, np.frombuffer(piece.ids, "<u4").tolist()) == (
        7,
        0,
        [2],
    )


def test_jaccard_join_summarizes_sets_on_isolated_worker():
    join = JaccardJoin(width=2)
    batch = pa.record_batch({"key": [1, 2, 3], "text": ["a b c", "A  b C", "a"]})
    [summary_batch] = run_on_isolated_worker(lambda: list(join._summarize([batch])))
    original_digest, duplicate_digest, other_digest = summary_batch[
        "digest"
    ].to_pylist()
    assert summary_batch["size"].to_pylist() == [2, 2, 1]
    assert original_digest == duplicate_digest != other_digest
