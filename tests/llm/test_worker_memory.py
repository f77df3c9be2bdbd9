"""Tests for Python worker memory usage during and after a task."""

import subprocess
import sys
from pathlib import Path

import pyarrow as pa

from weftworks.llm import sentence_pieces
from weftworks.llm.inputs import PIECE_VOCABULARY, vocabulary_path
from weftworks.llm.piece_model import SentencePieceModel

# Frees 200 MB of heap below a live allocation, then prints the process's RSS growth in bytes.
TASK_SCRIPT = """
import mmap, pathlib
import numpy as np, pyarrow as pa
from weftworks.llm import arrays

def resident():
    return int(pathlib.Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

for batch in arrays.slices([pa.record_batch({"text": ["a"]})], "text"):
    before = resident()
    kept = [np.ones(5000) for _ in range(5000)][-1]
print(resident() - before)
"""


def test_completed_task_releases_freed_memory_to_os():
    rss_growth = subprocess.check_output(
        [sys.executable, "-c", TASK_SCRIPT], cwd=Path(__file__).parents[2]
    )
    assert int(rss_growth) < 50 << 20


def test_large_batch_is_fully_encoded_in_one_megabyte_chunks():
    model = SentencePieceModel(vocabulary_path(PIECE_VOCABULARY))
    batch = pa.record_batch(
        {"doc_id": list(range(3000)), "text": ["wool " * 200] * 3000}
    )
    row_counts = [
        len(encoded_batch)
        for encoded_batch in sentence_pieces._encode(model, iter([batch]))
    ]
    assert sum(row_counts) == 3000 and max(row_counts) < 1100
