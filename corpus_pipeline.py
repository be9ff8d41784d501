"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output, and the directory of the corpus tables. Every stage except
the last returns a subset of its input rows with all columns unchanged. Empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cupel.llm import queries
from cupel.llm.byte_bpe import ByteBpe
from cupel.llm.corpus import load, repartition_to_cores
from cupel.llm.jaccard_join import JaccardJoin
from cupel.llm.language_id import LanguageIdentifier
from cupel.llm.mixing import Mixture, classify_topic
from cupel.llm.token_counts import count_tokens
from cupel.llm.tokenizer import Tokenizer, tokenizer_path
from cupel.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from cupel.sources.scratch import new_scratch_path, materialize

# On average, each text segment's predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_CLARITY = 0.5

# At least half of a text must resemble the training text of some language, even if there are only a few languages.
MIN_LANGUAGE_FAMILIARITY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels table and drop documents that score as toxic."""
    docs = repartition_to_cores(docs)
    labels = load(spark, sf_dir, "labels").where(~queries.is_toxicity_holdout())
    return docs.where(
        ToxicityModel.fit(docs, labels).score("text") < TOXICITY_THRESHOLD
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop texts it cannot identify with confidence.

    Null texts and texts without letters are dropped. A null ``lang`` or a passage in a second language does not by
    itself exclude a document. If no language model can be trained, all rows are kept.
    """
    identifier = LanguageIdentifier.fit(docs, calibrate=True)
    if not identifier.automata:
        return docs
    pred_col = f"guess_{uuid.uuid4().hex}"
    is_clear = col(pred_col)["clarity"] >= MIN_LANGUAGE_CLARITY
    is_familiar = col(pred_col)["familiarity"] >= MIN_LANGUAGE_FAMILIARITY
    return (
        repartition_to_cores(docs)
        .withColumn(pred_col, identifier.identify("text"))
        .where(is_clear & is_familiar)
        .drop(pred_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Rows with a null id are dropped."""
    return JaccardJoin().deduplicate(repartition_to_cores(docs))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing by source, language and topic. Null is its own category in each."""
    docs = repartition_to_cores(docs)
    tokenizer = Tokenizer.load(tokenizer_path(queries.TOKENIZER_FILE))
    targets = queries.build_mixture_targets(classify_topic("text"))
    return Mixture.fit(
        docs, count_tokens("text", tokenizer), targets, queries.MIXTURE_SHARE
    ).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into doc_id, lang, source, token_ids and n_tokens. Null or empty text yields no tokens."""
    tokenizer = ByteBpe.load(tokenizer_path(queries.RANKS_FILE))
    encoded = repartition_to_cores(docs).select(
        "doc_id", "lang", "source", tokenizer.encode("text").alias("token_ids")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unclear_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents, materializing each stage's output in the shared scratch directory."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
