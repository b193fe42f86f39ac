"""Text fingerprints that keep every shingle hash below a fixed share of the hash range.

Because the bound is the same for every text, the fingerprint of a union is the union of the
fingerprints, and a short text can be looked up in a very long one: containment is estimated
from the hashes of the short text alone. A text with few hashes below the bound also keeps its
lowest `LEAST` hashes, so short texts compare exactly.

A null or blank text has an empty fingerprint. Texts of fewer than five words are one shingle.
Equal texts have equal fingerprints, however often they occur.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from plotline.llm.words import shingle_hashes, split_words, word_hashes

SHINGLE_WORDS = 5
# Hashes are kept as 48-bit numbers, eight characters each in the written form.
RANGE = 1 << 48
SHARE = 1 / 8
LEAST = 64


def _kept(values: np.ndarray) -> np.ndarray:
    """The hashes of sorted `values` that a fingerprint holds."""
    return values[:max(int(np.searchsorted(values, int(RANGE * SHARE))), LEAST)]


def sketch(text: str | None) -> np.ndarray:
    words = split_words((text or "").encode())
    return _kept(np.unique(shingle_hashes(word_hashes(words), SHINGLE_WORDS) >> np.uint64(16)))


def written(values: np.ndarray) -> str:
    """Sorted hashes as text: six bytes each, in base64."""
    return base64.b64encode(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def parsed(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def merged(a: str, b: str) -> str:
    """Fingerprint of the union of two texts' shingles."""
    return written(_kept(np.union1d(parsed(a), parsed(b))))


def _reach(values: np.ndarray) -> int:
    """Below this bound the fingerprint holds every hash of its text."""
    return RANGE if len(values) < LEAST else max(int(RANGE * SHARE), int(values[-1]) + 1)


def compare(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Hashes of a, of b and of both, below the bound that both fingerprints cover."""
    reach = np.uint64(min(_reach(a), _reach(b)))
    a, b = a[:np.searchsorted(a, reach)], b[:np.searchsorted(b, reach)]
    return len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))


def _likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    n_a, n_b, both = compare(parsed(a), parsed(b))
    return both / max(n_a + n_b - both, 1)


def _containment(a: str, b: str) -> float:
    n_a, _, both = compare(parsed(a), parsed(b))
    return both / n_a if n_a else 1.0


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column."""
    @F.pandas_udf("string")
    def make(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: written(sketch(text)))
    return make(text)


def _pairwise(measure, a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def make(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([measure(x or "", y or "") for x, y in zip(left, right)], dtype=float)
    return make(a, b)


def likeness(a: Column, b: Column) -> Column:
    """Estimated shared part of two texts' shingles (Jaccard), from their fingerprints."""
    return _pairwise(_likeness, a, b)


def containment(a: Column, b: Column) -> Column:
    """Estimated part of a's shingles that b holds too; 1 for an empty a."""
    return _pairwise(_containment, a, b)
