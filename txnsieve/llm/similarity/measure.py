"""The similarity measure interface that operators implement, and the hash key that identifies a text."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

from txnsieve.llm.kernels.ragged import RaggedArray

TEXT_KEY = ["node", "check"]


def text_key(text: Column | str) -> list[Column]:
    """Return two independent hashes that together identify a text. The first is its node id in the similarity graph."""
    return [xxhash64(text).alias("node"), xxhash64(lit("check"), text).alias("check")]


@dataclass(frozen=True)
class SimilarityMeasure(ABC):
    """A Jaccard similarity over shingles, with the LSH settings used to find pairs that meet `threshold`.

    Attributes:
        width: the number of words or characters per shingle.
        threshold: the minimum similarity for two texts to match.
        bands: the number of LSH bands; higher values reduce false negatives.
        band_size: the number of signature values per band; higher values reduce false-positive candidates.
    """

    width: int
    threshold: float
    bands: int
    band_size: int

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the other settings positive"
            )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share a band and become a candidate pair."""
        return 1 - (1 - similarity**self.band_size) ** self.bands

    @abstractmethod
    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle hashes of each text, including duplicates."""

    @abstractmethod
    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Return a signature of `bands * band_size` 32-bit values per row. Rows must be non-empty."""

    @abstractmethod
    def elements(self, shingles: RaggedArray) -> RaggedArray:
        """Convert shingles to sets whose unweighted Jaccard similarity equals the similarity of the texts."""
