"""A toxicity classifier: a factorization machine over the hashed terms of a text.

The model learns pairwise term interactions as well as per-term weights, so an insult combined with a mention of a
group can be toxic even if neither is on its own, however often it occurs. Features are binary and not normalized by
length, so a few words carry the same weight in a book as in a sentence. Length features let the model correct for
long texts containing more terms by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from yieldmill.llm.arrays import RaggedArray, lookup_indices
from yieldmill.llm.factorization import FactorizationMachine, fit_factorization_machine
from yieldmill.llm.frames import binary_labels, select_id_and_text
from yieldmill.llm.words import count_distinct, hash_strings, split_terms, chunk_texts

_STEM_LETTERS = 4
_BUCKET_BITS = 24

# The first buckets are reserved for length features, each indicating that a text has at least this many terms.
_LENGTH_BOUNDARIES = 64 << np.arange(24)


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hash buckets that have a nonzero parameter, and the factorization machine restricted to them."""

    features: np.ndarray
    machine: FactorizationMachine

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1. Null texts and texts with no known terms are scored by the bias alone."""
        return self.machine.forward(_extract_features(texts, self.features))[0]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 4,
    n_screened: int = 1024,
    max_examples: int = 50_000,
    max_text_bytes: int = 96 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on documents with a `label` of 0 or 1. Apply it with `scoring.score_documents`.

    Training uses a random sample of at most `max_examples` labelled documents and `max_text_bytes` of text in total,
    without truncation. Examples are deduplicated, and a document with both labels is treated as toxic. With no labels
    (e.g. an empty table), every text scores 1/3, so that none is rejected.

    Every term, however rare, is hashed to one of 2**24 buckets, and each bucket has a weight and `rank` factors.
    `n_screened` does not exclude any features; see `fit_factorization_machine`.
    """
    features, targets = _collect_training_examples(
        _sample_labelled_docs(
            select_id_and_text(docs),
            binary_labels(labels),
            max_examples,
            max_text_bytes,
            seed,
        )
    )
    buckets = _reindex_buckets(features.values)
    model = fit_factorization_machine(
        features,
        targets,
        rank,
        n_screened,
        np.searchsorted(buckets, len(_LENGTH_BOUNDARIES)),
        seed,
    )
    is_active = (model.weights != 0) | model.factors.any(axis=0)
    parameters = (
        values[..., is_active].astype(float)
        for values in (model.weights, model.factors)
    )
    return ToxicityModel(
        buckets[is_active], FactorizationMachine(model.bias, *parameters)
    )


def _extract_features(
    texts: pa.Array, known_buckets: np.ndarray | None = None
) -> RaggedArray:
    """Return each text's term, term prefix and length buckets, or their indices in `known_buckets` if given."""
    terms = split_terms(texts)
    stems = pc.utf8_slice_codeunits(
        terms.vocabulary, 0, _STEM_LETTERS
    ).dictionary_encode()
    hashes = np.column_stack(
        [
            hash_strings(terms.vocabulary),
            ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
        ]
    )
    n_boundaries = len(_LENGTH_BOUNDARIES)
    buckets = (
        n_boundaries + hashes.ravel() % ((1 << _BUCKET_BITS) - n_boundaries)
    ).astype(np.int32)
    # Treat text length as an extra term, with one bucket for each length boundary the text reaches.
    length_buckets = RaggedArray.of_lengths(
        np.tril_indices(n_boundaries)[1].astype(np.int32), np.arange(n_boundaries + 1)
    )
    bucket_lookup = RaggedArray.stack(
        [RaggedArray(buckets, np.arange(len(hashes) + 1) * 2), length_buckets]
    )
    length_ids = len(hashes) + np.searchsorted(
        _LENGTH_BOUNDARIES, terms.texts.lengths, "right"
    )
    term_ids = RaggedArray.of_lengths(
        np.insert(terms.texts.values, terms.texts.offsets[1:], length_ids),
        terms.texts.lengths + 1,
    )
    return count_distinct(
        term_ids.expand(
            bucket_lookup
            if known_buckets is None
            else _known(bucket_lookup, known_buckets)
        )
    )[0]


def _reindex_buckets(values: np.ndarray) -> np.ndarray:
    """Replace bucket ids with dense indices in place and return the sorted distinct buckets.

    Buckets that never occur can be omitted because their parameters would stay at 0.
    """
    bucket_to_index = np.zeros(1 << _BUCKET_BITS, np.int32)
    chunks = np.array_split(values, 64)
    for chunk in chunks:
        bucket_to_index[chunk] = 1
    buckets = np.flatnonzero(bucket_to_index).astype(np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    for chunk in chunks:
        chunk[:] = bucket_to_index[chunk]
    return buckets


def _known(rows: RaggedArray, known_buckets: np.ndarray) -> RaggedArray:
    indices = lookup_indices(known_buckets, rows.values)
    return RaggedArray.of_rows(
        indices[indices >= 0].astype(np.int32), rows.rows[indices >= 0], len(rows)
    )


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_text_bytes: int,
    seed: int,
) -> DataFrame:
    """Sample `text` and `label` rows. Only ids and sizes are shuffled, and only the sampled ids are broadcast."""
    sizes = docs.groupBy("doc_id").agg(
        coalesce(F.sum(octet_length("text")), lit(0)).alias("size")
    )
    eligible = sizes.where(col("size") <= max_text_bytes).join(labels, "doc_id")
    sampled = (
        eligible.orderBy(xxhash64("doc_id", lit(seed))).limit(max_examples).toArrow()
    )
    sampled = sampled.filter(
        sampled["size"].to_numpy().cumsum() <= max_text_bytes
    ).drop_columns("size")
    return docs.join(
        broadcast(docs.sparkSession.createDataFrame(sampled)), "doc_id"
    ).select("text", "label")


def _collect_training_examples(sample: DataFrame) -> tuple[RaggedArray, np.ndarray]:
    """Collect the feature buckets and labels of the distinct examples, in an order independent of partitioning."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_texts(batches):
            buckets = _extract_features(chunk["text"])
            packed = buckets.with_values(buckets.values.astype(np.int32)).to_binary()
            yield pa.record_batch({"label": chunk["label"], "features": packed})

    featurized = sample.mapInArrow(featurize, "label int, features binary").distinct()
    examples = featurized.toArrow().sort_by(
        [("features", "ascending"), ("label", "ascending")]
    )
    features = RaggedArray.from_binary(examples["features"], np.int32)
    targets = examples["label"].to_numpy()
    return features.with_values(features.values.copy()), targets
