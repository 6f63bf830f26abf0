"""Batch embedding with a caller-supplied model through ``predict_batch_udf``.

The model factory runs once per Python worker; rows reach it in Arrow batches. The
built-in ``hashing_text_model`` is a small feature-hashing embedder (signed token
hashes, L2-normalised) that needs no model files; any factory returning a function
from a NumPy array of texts to a 2-D float array can replace it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql import types as T


def hashing_text_model(dim: int = 64) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    def make_predict_fn():
        import re

        import xxhash
        word = re.compile(r"[^\W_]+", re.UNICODE)

        def predict(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float32)
            for row, text in enumerate(texts):
                for tok in word.findall(str(text).lower()):
                    h = xxhash.xxh64_intdigest(tok)
                    out[row, h % dim] += 1.0 if (h >> 63) & 1 else -1.0
                n = np.linalg.norm(out[row])
                if n > 0:
                    out[row] /= n
            return out
        return predict
    return make_predict_fn


def embed(text: Column, make_predict_fn=None, dim: int = 64, batch_size: int = 256) -> Column:
    """Embedding column (``array<float>``) of a text column."""
    fn = make_predict_fn or hashing_text_model(dim)
    udf = predict_batch_udf(fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size)
    return udf(text)
