"""Test cross parsing against a brute-force search, and language identification on held-out and edge-case rows."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import queries
from cupel.llm.language_id import LanguageIdentifier
from cupel.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import documents, generate_text
from tests.rows import to_tuples

# Syllables of three synthetic languages.
NORTH = "sk ag or vin hel stra ur"
SOUTH = "la mi é so na que ri"
WEST = "dwy bo ff yp cw pe dy"
BYTES = st.lists(st.sampled_from(b"aab c\x00\xff"), max_size=60).map(bytes)


def identify(spark, identifier, texts, fields=("lang", "score")) -> list[tuple]:
    docs = documents(spark, [(None, text) for text in texts]).coalesce(1)
    return to_tuples(
        docs.select(identifier.identify("text").alias("guess"))
        .select("guess.*")
        .select(*fields)
    )


@settings(deadline=None, max_examples=300)
@given(BYTES, BYTES)
def test_phrase_count_matches_greedy_longest_match_parse(source, text):
    n_phrases, start = 0, 0
    while start < len(text):
        start = max(
            [
                start + 1,
                *(
                    end
                    for end in range(start, len(text) + 1)
                    if text[start:end] in source
                ),
            ]
        )
        n_phrases += 1
    assert SuffixAutomaton.build(source).count_phrases(
        np.array(list(text), np.int32)[:, None]
    ) == [n_phrases]


def test_handles_edge_cases_and_language_with_tiny_sample(spark):
    rows = [(1, generate_text(0, 50, NORTH), "north")] * 40 + [
        (seed, generate_text(seed, 50, NORTH), "north") for seed in range(30)
    ]
    rows += [(None, generate_text(1, 3_000, SOUTH), "south"), (2, "a", "tiny")]
    rows += [(3, None, "mute"), (4, "12", "mute"), (5, "x", None)]
    identifier = LanguageIdentifier.fit(
        documents(spark, rows, "lang string"), sample_bytes=4_096
    )
    assert {
        lang: automaton.source_bytes for lang, automaton in identifier.automata.items()
    } == {
        "north": 4_096,
        "south": 4_096,
        "tiny": 1,
    }
    mostly_south = (
        f"{generate_text(91, 2_000, NORTH)} {generate_text(92, 20_000, SOUTH)}"
    )
    texts = [
        generate_text(90, 8, NORTH),
        generate_text(90, 8, SOUTH).upper().replace(" ", "!! | "),
        mostly_south,
        "zzz ж 日本",
    ]
    predictions = identify(spark, identifier, [*texts, None, "", " 123 ?! ", "😀 €"])
    assert [lang for lang, _ in predictions[:3]] == ["north", "south", "south"]
    assert min(score for _, score in predictions[:3]) > 0.9 > predictions[3][1]
    assert predictions[4:] == [("und", 0.0)] * 4


def test_long_mislabelled_texts_do_not_dominate_sample(spark):
    rows = [(seed, generate_text(seed, 12, NORTH), "north") for seed in range(100)]
    rows += [(seed, generate_text(seed, 12, SOUTH), "south") for seed in range(100)]
    rows += [
        (seed, generate_text(seed, 2_000, SOUTH), "north") for seed in range(100, 140)
    ]
    identifier = LanguageIdentifier.fit(
        documents(spark, rows, "lang string"), sample_bytes=4_096
    )
    predictions = identify(
        spark,
        identifier,
        [generate_text(200, 40, NORTH), generate_text(200, 40, SOUTH)],
    )
    assert [lang for lang, _ in predictions] == ["north", "south"]
    assert min(score for _, score in predictions) > 0.9


def test_fit_excludes_lines_in_other_languages(spark):
    rows = [
        (
            seed,
            f"{generate_text(seed, 12, NORTH)}\n{generate_text(seed + 500, 12, NORTH)}",
            "north",
        )
        for seed in range(100)
    ]
    rows += [
        (
            seed,
            f"{generate_text(seed, 12, NORTH)}\n{generate_text(seed, 12, SOUTH)}",
            "north",
        )
        for seed in range(100, 110)
    ]
    rows += [
        (seed, generate_text(seed, 12, SOUTH), "south") for seed in range(200, 500)
    ]
    identifier = LanguageIdentifier.fit(documents(spark, rows, "lang string"))
    only_in_south = np.array(list(b"que"), np.int32)[:, None]
    assert identifier.automata["north"].count_phrases(only_in_south) > 1
    assert identifier.automata["south"].count_phrases(only_in_south) == 1


def test_clarity_is_high_for_bilingual_text_and_low_for_gibberish(spark):
    rows = [
        (seed, generate_text(seed, 30, syllables), syllables[:2])
        for seed in range(60)
        for syllables in (NORTH, SOUTH, WEST)
    ]
    identifier = LanguageIdentifier.fit(
        documents(spark, rows, "lang string"), sample_bytes=4_096
    )
    bilingual_text = f"{generate_text(90, 900, NORTH)[:2_000]} {generate_text(91, 900, SOUTH)[:2_000]}"
    texts = [
        bilingual_text,
        "xjx zzjz " * 400,
        generate_text(92, 8, WEST),
        None,
        "12 ?",
    ]
    bilingual, gibberish, short, *no_letters = identify(
        spark, identifier, texts, ("score", "clarity")
    )
    assert bilingual[0] < 0.8 and bilingual[1] > 0.95
    assert gibberish == pytest.approx((1 / 3, 1 / 3), abs=0.05)
    assert short[0] == pytest.approx(short[1]) and no_letters == [(0.0, 0.0)] * 2


def test_breaks_ties_alphabetically(spark):
    docs = documents(
        spark, [(1, "same text", "b"), (2, "same text", "a")], "lang string"
    )
    assert identify(spark, LanguageIdentifier.fit(docs), ["same"]) == [("a", 0.5)]
    with pytest.raises(ValueError, match="too many"):
        LanguageIdentifier.fit(docs, sample_bytes=1 << 24)


def test_predicts_undetermined_without_training_data(spark):
    assert identify(
        spark, LanguageIdentifier.fit(documents(spark, [], "lang string")), ["text"]
    ) == [("und", 0.0)]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        to_tuples(
            pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "lang"])
        )
    )
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
