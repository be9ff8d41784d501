"""A fastText-style toxicity classifier: averaged subword embeddings followed by a linear softmax layer.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with subwords from Bojanowski et al.,
"Enriching Word Vectors with Subword Information" (2017). Each word is a bag of character n-grams, so an unseen
misspelling shares most of its embeddings with the intended word.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from cupel.llm.bag_softmax import SparseBags, SparseRows, train_jointly
from cupel.llm.batches import (
    split_batches_by_bytes,
    map_texts,
    build_struct_array,
    sanitize_text,
)
from cupel.llm.corpus import materialize_table
from cupel.llm.ragged import Ragged, lengths_to_offsets
from cupel.llm.words import GOLDEN_RATIO
from cupel.sources.scratch import temporary_folder

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7

_SHORTEST, _LONGEST = 3, 6
_NUM_NGRAM_LENGTHS = _LONGEST - _SHORTEST + 1
_BUCKET_BITS = 21

# Sentinel for an n-gram that would extend past the end of the word.
_NO_SUBWORD = 1 << _BUCKET_BITS

# Smoothing pseudocount, relative to the smaller class. Keeps the log-count ratios of rare subwords near zero.
_PRIOR_COUNT = 5

# Feature scale for training, since a discriminative subword has a relative frequency of about 1/1000 in a text.
_SHARE_SCALE = 1_000

# Training counts every word in a batch, which uses many times more memory than the text itself.
_TRAINING_BATCH_BYTES = 1 << 20

_BAG_OF_WORDS_SCHEMA = "struct<words array<string>, counts array<int>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with one row of ``embeddings`` per hash in ``subwords``. Unseen subwords get the zero vector."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_class: int = 4_000,
        dimensions: int = 8,
    ) -> "ToxicityModel":
        """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

        At most ``rows_per_class`` documents per class are sampled by a hash of their ids. Every subword in the sample
        gets an embedding. Training holds the distinct words of each sampled document in memory.

        Invalid labels, null ids and labels with no matching document are ignored. Conflicting labels resolve to toxic,
        and duplicate ids keep the maximum text. If either class has no examples, every text scores 0.5.
        """
        with temporary_folder(docs.sparkSession, "toxicity") as folder:
            counts, words, targets = _build_word_count_matrix(
                _sample_training_examples(docs, labels, rows_per_class, folder)
            )
        subwords, factors = _build_subword_factors(words)
        # Scale up discriminative subwords so that weight decay penalizes them less. No subword is scaled to zero.
        log_ratios = _compute_log_count_ratios(counts, factors, targets)
        scales = 1 + _SHARE_SCALE * log_ratios / log_ratios.max(initial=1)
        embeddings, output, bias = train_jointly(
            _build_feature_matrix(counts, factors, scales), targets, dimensions
        )
        return cls(subwords, embeddings * scales[:, None], output, bias)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, assuming equal class priors.

        The score depends only on the text. Null texts and texts with no words get the zero vector, leaving the bias.
        """
        # Averaging and the output layer are both linear, so each subword's logit contribution can be precomputed.
        subwords = self.subwords
        logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bias_logit = self.bias[1] - self.bias[0]

        def score_batch(texts: pa.Array) -> pa.Array:
            logits_by_subword = np.zeros(_NO_SUBWORD + 1, np.float32)
            logits_by_subword[subwords] = logits
            word_ids, vocab = _tokenize_words(texts)
            subword_ids = _hash_subwords(vocab)
            word_logits = subword_ids.with_values(
                logits_by_subword[subword_ids.values]
            ).sums()
            mean_logits = word_ids.with_values(
                word_logits[word_ids.values]
            ).sums() / _count_subwords(word_ids, subword_ids)
            return pa.array(0.5 + 0.5 * np.tanh((mean_logits + bias_logit) / 2))

        return map_texts(score_batch, "double", text)


def _tokenize_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on whitespace and return each text's word ids along with the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return (
        Ragged(
            encoded.indices.to_numpy(),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        ),
        encoded.dictionary,
    )


def _hash_subwords(words: pa.Array) -> Ragged:
    """Hash the character n-grams of each lowercased '<word>', grouped by start position."""
    normalized = pc.ascii_trim(pc.utf8_lower(words), string.punctuation).cast(
        pa.string()
    )
    delimited = pc.binary_join_element_wise("<", normalized, ">", "")
    code_points = np.frombuffer(
        Ragged.of_bytes(delimited).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    chars = Ragged(
        code_points, lengths_to_offsets(pc.utf8_length(delimited).to_numpy())
    )
    chars_left = chars.spread(chars.offsets[1:]) - np.arange(len(code_points))
    padded = np.pad(code_points, (0, _LONGEST))
    rolling_hash = np.zeros(len(code_points), np.uint64)
    ngrams = np.empty((len(code_points), _NUM_NGRAM_LENGTHS), np.int32)
    for length in range(1, _LONGEST + 1):
        rolling_hash = (
            rolling_hash + padded[length - 1 : length - 1 + len(rolling_hash)]
        ) * GOLDEN_RATIO
        if length >= _SHORTEST:
            ngrams[:, length - _SHORTEST] = np.where(
                chars_left >= length, rolling_hash >> 64 - _BUCKET_BITS, _NO_SUBWORD
            )
    return Ragged(ngrams.ravel(), chars.offsets * _NUM_NGRAM_LENGTHS)


def _count_subwords(word_ids: Ragged, subword_ids: Ragged) -> np.ndarray:
    """Count the subwords in each text, with a minimum of 1."""
    subwords_per_word = subword_ids.with_values(
        subword_ids.values != _NO_SUBWORD
    ).sums()
    return np.maximum(
        word_ids.with_values(subwords_per_word[word_ids.values]).sums(), 1
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, folder: str
) -> DataFrame:
    """Sample training examples (doc_id, toxic, text) from each class. Only the sampled texts are shuffled."""
    toxic = col("toxic").cast("int")
    doc_labels = (
        labels.where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    matched_labels = materialize_table(
        folder, doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    negatives, positives = (
        matched_labels.where(toxic == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    sampled_docs = sampled_docs.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "toxic").agg(
        sanitize_text(F.max("text")).alias("text")
    )


def _build_word_count_matrix(
    examples: DataFrame,
) -> tuple[SparseRows, pa.Array, np.ndarray]:
    """Return the document-term count matrix, vocabulary and labels. All are empty unless both classes are present."""

    def count_words(texts: pa.Array) -> pa.Array:
        word_ids, vocab = _tokenize_words(texts)
        _, counts = np.unique(
            word_ids.spread(np.arange(len(texts)) * len(vocab)) + word_ids.values,
            return_counts=True,
        )
        unique_ids = word_ids.distinct()
        word_lists = pa.ListArray.from_arrays(
            pa.array(unique_ids.offsets, pa.int32()), vocab.take(unique_ids.values)
        )
        return build_struct_array(
            words=word_lists,
            counts=unique_ids.with_values(counts.astype(np.int32)).to_lists(),
        )

    bag_of_words = map_texts(
        count_words, _BAG_OF_WORDS_SCHEMA, "text", batch_bytes=_TRAINING_BATCH_BYTES
    )
    table = (
        examples.select("doc_id", "toxic", bag_of_words.alias("bag"))
        .toArrow()
        .sort_by("doc_id")
    )
    if len(table["toxic"].unique()) < 2:
        table = table.schema.empty_table()
    words, counts = table["bag"].combine_chunks().flatten()
    encoded = words.flatten().dictionary_encode()
    columns = Ragged(
        encoded.indices.to_numpy(), lengths_to_offsets(words.value_lengths().to_numpy())
    )
    matrix = SparseRows(
        columns, len(encoded.dictionary), counts.flatten().to_numpy().astype(np.float32)
    )
    return matrix, encoded.dictionary, table["toxic"].to_numpy()


def _build_subword_factors(words: pa.Array) -> tuple[np.ndarray, list[SparseRows]]:
    """Return the distinct subwords and two sparse factors whose product is the word-by-subword count matrix.

    N-grams with the same start position co-occur in many words. Factoring through these groups halves the entry count.
    """
    group_type = pa.binary(4 * _NUM_NGRAM_LENGTHS)
    chunks = []
    lengths = [np.empty(0, np.int64)]
    for (batch,) in split_batches_by_bytes(words):
        subword_ids = _hash_subwords(batch)
        groups = Ragged(
            subword_ids.values.reshape(-1, _NUM_NGRAM_LENGTHS),
            subword_ids.offsets // _NUM_NGRAM_LENGTHS,
        )
        groups = groups.where(groups.values[:, 0] != _NO_SUBWORD)
        chunks.append(
            pa.Array.from_buffers(
                group_type,
                len(groups.values),
                [None, pa.py_buffer(groups.values.tobytes())],
            )
        )
        lengths.append(groups.lengths)
    encoded = pa.chunked_array(chunks, group_type).dictionary_encode().combine_chunks()
    unique_groups = Ragged.of_bytes(encoded.dictionary)
    ngrams = Ragged(unique_groups.values.view(np.int32), unique_groups.offsets // 4)
    ngrams = ngrams.where(ngrams.values != _NO_SUBWORD)
    subwords, columns = np.unique(ngrams.values, return_inverse=True)
    return subwords, [
        SparseRows(
            Ragged(
                encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(lengths))
            ),
            len(ngrams),
        ),
        SparseRows(ngrams.with_values(columns.astype(np.int32)), len(subwords)),
    ]


def _compute_log_count_ratios(
    counts: SparseRows, factors: list[SparseRows], targets: np.ndarray
) -> np.ndarray:
    """Compute each subword's absolute log-count ratio between the classes, using sublinear (log) term frequencies."""
    sublinear_counts = SparseBags(
        [replace(counts, weights=1 + np.log(counts.weights)), *factors]
    )
    class_counts = np.array([(targets == label) @ sublinear_counts for label in (0, 1)])
    totals = np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    clean_freqs, toxic_freqs = class_counts / totals + _PRIOR_COUNT / totals.min()
    return np.abs(np.log(toxic_freqs / clean_freqs))


def _build_feature_matrix(
    counts: SparseRows, factors: list[SparseRows], scales: np.ndarray
) -> SparseBags:
    """Build the matrix of relative subword frequencies per example, multiplied by ``scales``."""
    subwords_per_doc = SparseBags([counts, *factors]) @ np.ones_like(scales)
    frequencies = counts.weights / counts.columns.spread(
        np.maximum(subwords_per_doc, 1)
    )
    return SparseBags([replace(counts, weights=frequencies), *factors], scales)
