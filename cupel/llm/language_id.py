"""Language identification by cross parsing: predict the language whose sample parses a text into the fewest phrases.

Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences" (1993). A phrase is the longest match
found by a suffix automaton built from the language's sample. Phrase counts are normalised to bits per byte of text.
Each phrase costs an offset into the sample plus a length, which compensates for the longer matches of larger samples.
"""

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    lit,
    median,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    reverse,
    split,
    xxhash64,
)

from cupel.llm.batches import map_texts, build_struct_array, sanitize_text
from cupel.llm.corpus import materialize_table
from cupel.llm.ragged import Ragged, lengths_to_offsets
from cupel.llm.suffix_automaton import END_SYMBOL, SuffixAutomaton
from cupel.llm.words import IS_LETTER
from cupel.operators.skew import lookup_join
from cupel.sources.scratch import temporary_folder

UNDETERMINED = "und"

# An automaton uses about 20 bytes per sample byte, and every task holds all automata in memory.
MAX_TOTAL_SAMPLE_BYTES = 16 << 20

# Texts are split into chunks of this size for vectorised parsing. Phrases end at chunk boundaries in every language.
_CHUNK_BYTES = 256

# The number of candidate lines per sample, and the minimum a sample contains if the language has enough short lines.
# The minimum keeps any single line from dominating a language's model.
_DRAWN_LINES, _LEAST_LINES = 1_000, 32

# The initial model confirms a line's label if it finds that language nine times as likely as all others combined.
_CONFIRMATION_THRESHOLD = 0.9

_AUTOMATON_SCHEMA = "lang string, edges binary, openers binary, size int"
_PREDICTION_SCHEMA = (
    "struct<lang string, score double, clarity double, familiarity double>"
)

_LETTERS_OR_SPACE = np.where(IS_LETTER, np.arange(256), ord(" ")).astype(np.uint8)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one automaton per language, sorted alphabetically, and upper ``bounds`` on phrases per byte."""

    automata: dict[str, SuffixAutomaton]
    bounds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_bytes: int = 1 << 16,
        sample_documents: int = 1_000,
        calibrate: bool = False,
    ) -> "LanguageIdentifier":
        """Train on ``lang`` and ``text``. Rows with a null language or no letters are ignored.

        Each language is trained on at most ``sample_bytes`` of lines from up to ``sample_documents`` distinct texts,
        both sampled by hash. Labels apply to whole documents, and a foreign quotation or licence line would contaminate
        a sample, so training takes two passes: the second samples only lines whose label the initial model confirms.
        A language with no confirmed lines keeps its initial automaton. The automata are built on the executors.

        With ``calibrate``, the ``familiarity`` thresholds are also fitted. Text that exceeds them is excluded from the
        samples, where it would match itself and appear familiar. A language with too little text for a holdout set
        gets no threshold.

        Raises ValueError if the combined samples could exceed ``MAX_TOTAL_SAMPLE_BYTES``.
        """
        texts = _filter_training_rows(labelled).withColumn("hash", xxhash64("text"))
        with temporary_folder(labelled.sparkSession, "languages") as temp_dir:
            sampled_keys = materialize_table(
                temp_dir, _sample_one_per_bucket(texts.drop("text"), sample_documents)
            )
            n_languages = sampled_keys.select("lang").distinct().count()
            if n_languages * sample_bytes > MAX_TOTAL_SAMPLE_BYTES:
                raise ValueError(
                    f"{n_languages} languages are too many for samples of {sample_bytes} bytes"
                )
            examples = lookup_join(
                texts, sampled_keys, ["lang", "hash"]
            ).dropDuplicates(["lang", "hash"])
            line = explode(split(sanitize_text("text"), "\n")).alias("text")
            lines = materialize_table(
                temp_dir, _filter_training_rows(examples.select("lang", line))
            )
            lines, thresholds = (
                _calibrate_thresholds(lines, n_languages, sample_bytes, temp_dir)
                if calibrate
                else (lines, {})
            )
            initial_model = cls(
                _build_automata(lines, n_languages, sample_bytes, seed=0)
            )
            scored = lines.withColumn("guess", initial_model.identify("text"))
            confirmed = scored.where(
                (col("guess.lang") == col("lang"))
                & (col("guess.score") > _CONFIRMATION_THRESHOLD)
            )
            return cls(
                initial_model.automata
                | _build_automata(confirmed, n_languages, sample_bytes, seed=1),
                thresholds,
            )

    def identify(self, text: Column | str) -> Column:
        """Predict the ``lang`` of the full text, with a ``score``, ``clarity`` and ``familiarity`` from 0 to 1.

        ``score`` is the predicted language's normalised per-byte likelihood. It is near 1 for monolingual text, near
        0.5 for bilingual text, and 1 / (number of languages) for text that matches none. ``clarity`` is the mean of
        each chunk's top score, so it is low only for text that matches no language.

        Both are relative to the trained languages. ``familiarity`` is the fraction of the text in chunks that are
        within their best language's threshold, if it has one, so it works for any number of languages.

        Only lowercased letters and word boundaries are considered. Ties are broken alphabetically. Returns 'und' with
        all three metrics at 0 if the text is null or has no letters, or if the model has no languages.
        """
        return map_texts(self._identify, _PREDICTION_SCHEMA, text, batch_bytes=2 << 20)

    def _identify(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.automata, UNDETERMINED])
        label_ids, (scores, clarity, familiarity) = np.full(
            len(texts), len(self.automata)
        ), np.zeros((3, len(texts)))
        if self.automata:
            chunks, phrase_counts = self._parse(_normalise_texts(texts))
            bits = phrase_counts * np.array(
                [
                    [_compute_phrase_bits(automaton)]
                    for automaton in self.automata.values()
                ]
            )
            sizes = np.maximum(chunks.sums(), 1)
            entropies = (
                np.array([chunks.with_values(lang_bits).sums() for lang_bits in bits])
                / sizes
            )
            weighted_scores = chunks.with_values(
                _compute_top_probability(bits / chunks.values) * chunks.values
            )
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            label_ids[has_letters] = entropies.argmin(axis=0)[has_letters]
            scores[has_letters] = _compute_top_probability(entropies)[has_letters]
            clarity[has_letters] = (weighted_scores.sums() / sizes)[has_letters]
            within_threshold = self._within_bounds(
                chunks.values, phrase_counts, bits.argmin(axis=0)
            )
            familiarity[has_letters] = (chunks.where(within_threshold).sums() / sizes)[
                has_letters
            ]
        return build_struct_array(
            lang=labels.take(label_ids),
            score=scores,
            clarity=clarity,
            familiarity=familiarity,
        )

    def _within_bounds(
        self, sizes: np.ndarray, phrase_counts: np.ndarray, label_ids: np.ndarray
    ) -> np.ndarray:
        """Check each chunk against its predicted language's threshold, excluding the final, truncated phrase."""
        thresholds = np.array(
            [self.bounds.get(lang, math.inf) for lang in self.automata]
        )
        return (
            phrase_counts[label_ids, np.arange(len(label_ids))] - 1
            <= thresholds[label_ids] * sizes
        )

    def _phrase_rates(self, texts: pa.Array, langs: pa.Array) -> pa.Array:
        """Return each text's phrases per byte in its given language, or null if that language is not in the model."""
        if not self.automata:
            return pa.nulls(len(texts), pa.float64())
        chunks, phrase_counts = self._parse(_normalise_texts(texts))
        label_ids = pc.index_in(langs, pa.array(list(self.automata)))
        chunk_labels = chunks.spread(label_ids.fill_null(0).to_numpy())
        rates = chunks.with_values(
            phrase_counts[chunk_labels, np.arange(len(chunk_labels))]
        ).sums() / np.maximum(chunks.sums(), 1)
        return pc.if_else(label_ids.is_valid(), rates, None)

    def _parse(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each text's chunk sizes in bytes, and the phrase counts indexed by language and chunk."""
        padding = -texts.lengths % _CHUNK_BYTES
        padded = np.insert(
            texts.values.astype(np.int16),
            np.repeat(texts.offsets[1:], padding),
            END_SYMBOL,
        )
        symbols = padded.reshape(-1, _CHUNK_BYTES).T.astype(np.int32, order="C")
        pad_counts = np.count_nonzero(symbols == END_SYMBOL, axis=0)
        phrase_counts = np.array(
            [
                automaton.count_phrases(symbols) - pad_counts
                for automaton in self.automata.values()
            ]
        )
        return (
            Ragged(
                _CHUNK_BYTES - pad_counts,
                lengths_to_offsets((texts.lengths + padding) // _CHUNK_BYTES),
            ),
            phrase_counts,
        )


def _compute_top_probability(entropies: np.ndarray) -> np.ndarray:
    """Return the top language's normalised likelihood, given one row of bits per byte for each language."""
    return 1 / np.exp2(entropies.min(axis=0) - entropies).sum(axis=0)


def _compute_phrase_bits(automaton: SuffixAutomaton) -> float:
    """Return the bits needed to encode one phrase: a sample offset or literal byte, plus a length."""
    return math.log2(automaton.source_bytes + 256) + math.log2(_CHUNK_BYTES)


def _normalise_texts(texts: pa.Array) -> Ragged:
    """Convert to lowercase bytes, collapse each run of ASCII non-letters to one space, and strip leading spaces."""
    lowered = Ragged.of_bytes(pc.utf8_lower(texts))
    content = _LETTERS_OR_SPACE[lowered.values]
    is_space = content == ord(" ")
    after_space = np.concatenate([[True], is_space])
    after_space[lowered.offsets] = True
    return lowered.with_values(content).where(~(is_space & after_space[:-1]))


def _filter_training_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).select(
        "lang", "text"
    )


def _sample_one_per_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Keep the row with the minimum ``hash`` per language and bucket, which caps the row count of each language."""
    by_bucket = df.groupBy("lang", pmod("hash", lit(n_buckets)))
    aggs = (min_by(name, "hash").alias(name) for name in df.columns if name != "lang")
    return by_bucket.agg(*aggs).select(*df.columns)


def _build_automata(
    lines: DataFrame, n_languages: int, sample_bytes: int, seed: int
) -> dict[str, SuffixAutomaton]:
    """Sample each language and build its automaton. Very long lines only fill leftover space, shortest first."""
    hashed = lines.select("lang", "text", xxhash64(lit(seed), "text").alias("hash"))
    candidates = _sample_one_per_bucket(hashed, _DRAWN_LINES).repartition(
        4 * n_languages + 1, "lang"
    )
    size = octet_length("text")
    window = Window.partitionBy("lang").orderBy(
        greatest(size, lit(sample_bytes // _LEAST_LINES)), "hash"
    )
    samples = candidates.withColumn("start", F.sum(size).over(window) - size).where(
        col("start") < sample_bytes
    )
    rows = (
        samples.groupBy("lang")
        .applyInArrow(
            lambda sample: _build_automaton_row(sample, sample_bytes), _AUTOMATON_SCHEMA
        )
        .collect()
    )
    return {
        row.lang: SuffixAutomaton(
            _decode_int32(row.edges), _decode_int32(row.openers), row.size
        )
        for row in sorted(rows)
    }


def _calibrate_thresholds(
    lines: DataFrame, n_languages: int, sample_bytes: int, temp_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    """Fit a phrases-per-byte threshold for each language. Return the line chunks that pass, and the thresholds.

    A threshold is the midpoint between the rates of a language's text and of the same text reversed, which has the same
    letters and word lengths but belongs to no language. A sample matches itself in a single phrase, so rates come from
    two-fold cross-validation. Medians make the thresholds robust to junk and foreign-language lines.
    """
    line_chunks = regexp_extract_all("text", lit(f".{{1,{_CHUNK_BYTES}}}"), 0)
    chunks = _filter_training_rows(
        lines.select("lang", explode(line_chunks).alias("text"))
    )
    in_first_fold = F.hash("text") < 0

    def score_fold(is_held_out: Column) -> DataFrame:
        fold_model = LanguageIdentifier(
            _build_automata(
                chunks.where(~is_held_out), n_languages, sample_bytes, seed=2
            )
        )
        forward_rate, backward_rate = (
            map_texts(
                fold_model._phrase_rates,
                "double",
                text,
                col("lang"),
                batch_bytes=2 << 20,
            )
            for text in ("text", reverse("text"))
        )
        return chunks.where(is_held_out).withColumns(
            {"forwards": forward_rate, "backwards": backward_rate}
        )

    scored = materialize_table(
        temp_dir, score_fold(in_first_fold).union(score_fold(~in_first_fold))
    )
    forward_median = median("forwards")
    backward_median = median("backwards")
    thresholds = dict(
        scored.groupBy("lang")
        .agg(
            greatest(forward_median, (forward_median + backward_median) / 2).alias(
                "bound"
            )
        )
        .dropna()
        .collect()
    )
    threshold = from_json(lit(json.dumps(thresholds)), "map<string, double>")[
        col("lang")
    ]
    return (
        scored.where(coalesce(col("forwards") <= threshold, lit(True))).select(
            "lang", "text"
        ),
        thresholds,
    )


def _build_automaton_row(sample: pa.Table, sample_bytes: int) -> pa.Table:
    source = _normalise_texts(sample.sort_by("start")["text"].combine_chunks()).values[
        :sample_bytes
    ]
    automaton = SuffixAutomaton.build(source.tobytes())
    arrays = {
        "edges": [automaton.edges.tobytes()],
        "openers": [automaton.openers.tobytes()],
    }
    return pa.table(
        {
            "lang": sample["lang"][:1],
            **arrays,
            "size": pa.array([len(source)], pa.int32()),
        }
    )


def _decode_int32(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.int32)
