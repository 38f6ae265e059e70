"""Word shingle sets, stored as sorted 64-bit hashes, and their MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from incident_atlas.llm.batches import find_run_starts, splitmix64, slice_batches

# Number of 16-bit MinHash values in a signature.
SIGNATURE_LENGTH = 128
_SHINGLE_BATCH_SIZE = 1024


def shingle_set(data: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. Fewer words form a single shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, data.lower().split()), np.uint64)
    shingles = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        shingles = shingles[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[offset:]
    shingles.sort()
    return shingles[find_run_starts(shingles)]


def compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Return the low 16 bits of the minimum shingle hash under each permutation, defined by an odd multiplier."""
    hashes = (shingles >> 32).astype(np.uint32)
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = np.multiply.outer(
            multipliers, hashes[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(np.uint16).tobytes()


def signature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a binary signature column to a matrix with one row of MinHash values per signature."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(
        -1, SIGNATURE_LENGTH
    )


def with_signatures(texts: DataFrame, width: int, seed: int) -> DataFrame:
    """Replace the ``data`` column with ``set_digest``, ``n_shingles`` and ``signature``."""
    random_bits = splitmix64(
        splitmix64(np.arange(SIGNATURE_LENGTH, dtype=np.uint64))
        ^ np.uint64(seed % 2**64)
    )
    multipliers = random_bits.astype(np.uint32) | 1

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                shingle_set(data, width) for data in batch["data"].to_pylist()
            ]
            yield (
                batch.drop_columns("data")
                .append_column(
                    "set_digest",
                    pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                )
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "signature",
                    pa.array(
                        (
                            compute_minhash(shingles, multipliers)
                            for shingles in shingle_sets
                        ),
                        pa.binary(),
                    ),
                )
            )

    passthrough_ddl = texts.drop("data").schema.toDDL()
    return texts.mapInArrow(
        compute_signatures,
        f"{passthrough_ddl}, set_digest BINARY, n_shingles BIGINT, signature BINARY",
    )
