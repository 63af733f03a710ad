"""Slices hold every text once, and models and encoders give the same for any size of slice."""

from __future__ import annotations

import pyarrow as pa
import pytest

from rillflow.llm import bpe, language
from rillflow.llm.slices import slices
from tests.llm.rows import texts


@pytest.mark.parametrize("size", [1, 300, 10**9])
def test_slices_join_to_the_column(size):
    column = pa.array(texts())
    cut = list(slices(column, size))
    assert [t for part in cut for t in part] == texts()
    assert all(sum(len((t or "").encode()) for t in part[:-1]) < size for part in cut)
    assert list(slices(column[:0], size)) == []


def test_results_do_not_depend_on_slices():
    column = pa.array(texts())
    encoder = bpe.BytePairs(bpe.tokenizer_path())
    whole = [x.tolist() for x in encoder.encode_all(column.to_pylist())]
    assert [x.tolist() for part in slices(column, 300) for x in encoder.encode_all(part)] == whole
    model = language.train([("abc dea " * 30, "x"), ("eda cba " * 30, "y")], steps=20)
    whole = model.predict(column.to_pylist())
    cut = [found for part in slices(column, 300) for found in model.predict(part)]
    assert [lang for lang, _ in cut] == [lang for lang, _ in whole]
    assert [score for _, score in cut] == pytest.approx([score for _, score in whole], abs=1e-5)
