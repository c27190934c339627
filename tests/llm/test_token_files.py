"""Token files against the tokenizers library."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import token_files as tf

SCHEMA = "doc_id long, text string, start string, part string"


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1))))
@settings(max_examples=200, deadline=None)
def test_numbers_come_back(values):
    packed = tf.pack(np.array(values, np.uint32))
    found, end = tf.unpack(np.frombuffer(b"x" + packed + bytes(3), np.uint8), 1, len(values))
    assert found.tolist() == values and end == 1 + len(packed)
