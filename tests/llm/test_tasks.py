"""Tests for task serialization, input slicing and the query plans of shuffle-free operators."""

from __future__ import annotations

import re
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tallyhouse.llm import queries, tasks
from tallyhouse.llm.minhash import MinHasher


def explain_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['tallyhouse'] = None;"
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b c d e f']))[0]['n_shingles'])"
    )
    pickled_task = cloudpickle.dumps(MinHasher().sketch)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
    )
    assert stdout.strip() == b"2"


def test_slices_contain_each_text_once_and_stay_near_target_size(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = pa.array(["abcd", None, "efghij", "k" * 25, "l", "m"])
    slices = [text_slice.to_pylist() for text_slice in tasks.iter_text_slices(texts)]
    assert slices == [["abcd", "", "efghij"], ["k" * 25], ["l", "m"]]
