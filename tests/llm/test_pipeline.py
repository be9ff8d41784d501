"""Test the corpus pipeline on a synthetic corpus with known cases for each stage."""

import pytest

import corpus_pipeline
from cupel.llm import queries
from cupel.llm.corpus import SCHEMAS
from cupel.sources.scratch import materialize
from tests.llm.corpora import documents, generate_text
from tests.llm.test_language_id import NORTH, SOUTH, WEST
from tests.llm.test_tokens import library_encoder
from tests.rows import make_df, to_tuples


def write_tables(spark, output_dir: str, **tables: list[tuple]) -> None:
    for name, rows in tables.items():
        make_df(spark, SCHEMAS[name], rows).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def test_each_stage_drops_only_expected_rows(spark, folder):
    def make_row(doc_id: int, suffix: str = "") -> tuple:
        syllables, lang = (NORTH, "north") if doc_id % 3 else (SOUTH, "south")
        return (
            doc_id,
            generate_text(doc_id, 80, syllables) + suffix,
            lang,
            f"source{doc_id % 2}",
        )

    # The insult is synthetic test data.
    clean, toxic = [make_row(i) for i in range(100)], [
        make_row(i, " blockhead" * 2) for i in range(100, 140)
    ]
    clean += [(150, generate_text(150, 20_000, NORTH), None, None)]
    undetermined = [
        (200, None, "north", None),
        (201, "", None, "source0"),
        (202, "12 34 ?", "south", "source0"),
    ]
    duplicates = [
        (300, *clean[0][1:]),
        (301, clean[1][1].upper() + " sk", *clean[1][2:]),
        (None, *clean[2][1:]),
    ]
    write_tables(spark, folder, labels=[(i, 1, int(i >= 100)) for i in range(130)])
    docs = documents(
        spark,
        [*clean, clean[5], *toxic, *undetermined, *duplicates],
        "lang string, source string",
    )

    output_ids, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder), f"{folder}/{name}")
        output_ids[name] = sorted(
            (doc_id for (doc_id,) in to_tuples(docs.select("doc_id"))), key=str
        )

    def get_sorted_ids(*rows: tuple) -> list:
        return sorted((doc_id for doc_id, *_ in rows), key=str)

    assert output_ids["toxicity"] == get_sorted_ids(
        *clean, clean[5], *undetermined, *duplicates
    )
    assert output_ids["language_id"] == get_sorted_ids(*clean, clean[5], *duplicates)
    assert output_ids["near_duplicates"] == get_sorted_ids(*clean)
    assert output_ids["byte_bpe"] == output_ids["mixing"] and set() < set(
        output_ids["mixing"]
    ) < set(output_ids["near_duplicates"])
    encode = library_encoder(queries.RANKS_FILE)
    texts = {doc_id: text for doc_id, text, *_ in clean}
    assert all(row.token_ids == encode(texts[row.doc_id]) for row in docs.collect())


def test_language_filter_keeps_multilingual_documents(spark, folder):
    rows = [
        (seed, generate_text(seed, 30, syllables), syllables[:2])
        for seed in range(60)
        for syllables in (NORTH, SOUTH, WEST)
    ]
    rows += [
        (
            n_words,
            f"{generate_text(1, 200, NORTH)} {generate_text(2, n_words, SOUTH)}",
            None,
        )
        for n_words in range(100, 400, 5)
    ]
    rows += [
        (
            400,
            " ".join(
                generate_text(3, 900, syllables)[:2_000]
                for syllables in (NORTH, SOUTH, WEST)
            ),
            None,
        )
    ]
    docs = documents(spark, [*rows, (500, "xjx zzjz " * 400, None)], "lang string")
    filtered_df = corpus_pipeline.drop_unclear_language(spark, docs, folder)
    assert sorted(to_tuples(filtered_df.select("doc_id"))) == sorted(
        row[:1] for row in rows
    )


@pytest.mark.parametrize("learned", [[NORTH], [NORTH, SOUTH]], ids=["one", "two"])
def test_drops_gibberish_and_unknown_languages_with_few_training_languages(
    spark, folder, learned
):
    rows = [
        (seed, generate_text(seed, 30, syllables), syllables[:2])
        for seed in range(60)
        for syllables in learned
    ]
    rows += [
        (100 + n_words, generate_text(100 + n_words, n_words, NORTH), None)
        for n_words in (1, 3, 10, 50, 2_000)
    ]
    # The gibberish is synthetic test data.
    unknown_rows = [
        (500, "xjx zzjz " * 400, None),
        (501, generate_text(1, 200, WEST), None),
        (502, generate_text(2, 8, WEST), "sk"),
    ]
    filtered_df = corpus_pipeline.drop_unclear_language(
        spark, documents(spark, rows + unknown_rows, "lang string"), folder
    )
    assert sorted(to_tuples(filtered_df.select("doc_id"))) == sorted(
        row[:1] for row in rows
    )


@pytest.mark.filterwarnings("error::RuntimeWarning")
def test_empty_corpus_returns_no_rows(spark, folder):
    write_tables(spark, folder, documents=[], labels=[])
    assert corpus_pipeline.run(spark, folder).isEmpty()
