"""Queries that run each corpus operator with its production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, octet_length, sha2

from cupel.llm import token_store
from cupel.llm.byte_bpe import ByteBpe
from cupel.llm.corpus import load, load_documents
from cupel.llm.jaccard_join import JaccardJoin
from cupel.llm.language_id import LanguageIdentifier
from cupel.llm.mixing import Mixture, MixtureTarget, is_sampled, classify_topic
from cupel.llm.quality import QualityRules
from cupel.llm.token_counts import count_tokens
from cupel.llm.tokenizer import Tokenizer, tokenizer_path
from cupel.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from cupel.llm.url_filter import Rule, UrlFilter
from cupel.sources.scratch import new_scratch_path, materialize

# The same vocabulary in Hugging Face tokenizers format and as a tiktoken ranks file.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
END_ID = 2

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Fraction of the corpus's tokens to sample for the training mixture.
MIXTURE_SHARE = 0.5


def build_mixture_targets(topic: Column | str) -> list[MixtureTarget]:
    """Build targets that rebalance sources most strongly, then languages, then topics."""
    return [
        MixtureTarget(topic, exponent=0.9),
        MixtureTarget("lang", exponent=0.7),
        MixtureTarget("source", exponent=0.5),
    ]


def is_toxicity_holdout() -> Column:
    """Return a predicate for the third of documents whose labels are held out from toxicity training."""
    return _assign_fold(3) == 1


def is_language_holdout() -> Column:
    """Return a predicate for the quarter of documents held out from language identification training."""
    return _assign_fold(4) == 2


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin().components(load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, returning doc_id, held_out, score and predicted (0 or 1)."""
    docs = load_documents(spark, data_dir)
    held_out = is_toxicity_holdout()
    model = ToxicityModel.fit(docs, load(spark, data_dir, "labels").where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the base rules and their language's perplexity band."""
    return QualityRules().judge(load_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using ``URL_RULES``, falling back to its similarity to URLs that match a rule."""
    return UrlFilter(URL_RULES).judge(load(spark, data_dir, "pages"))


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit (exceeds the context window) for every document."""
    tokenizer = Tokenizer.load(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    size_cols = n_bytes.alias("n_bytes"), count_tokens("text", tokenizer).alias(
        "n_tokens"
    )
    doc_sizes = load_documents(spark, data_dir).select("doc_id", *size_cols)
    return doc_sizes.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning doc_id, n_tokens and SHA-256 digests of the ids and decoded bytes."""
    bpe = ByteBpe.load(tokenizer_path(RANKS_FILE, tokenizer_dir))
    round_trips = load_documents(spark, data_dir).select(
        "doc_id", bpe.round_trip("text").alias("trip")
    )
    return round_trips.select(
        "doc_id",
        expr("length(trip.ids) DIV 4").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def training_mixture(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample half of the corpus's tokens according to ``build_mixture_targets``.

    Returns doc_id, source, lang, topic, n_tokens, probability and sampled for every document.
    """
    n_tokens = count_tokens(
        "text", Tokenizer.load(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    )
    columns = (
        "doc_id",
        "source",
        "lang",
        classify_topic("text").alias("topic"),
        n_tokens.alias("n_tokens"),
    )
    doc_stats = materialize(
        load_documents(spark, data_dir).select(*columns),
        new_scratch_path(spark, "weights"),
    )
    mixture = Mixture.fit(
        doc_stats, "n_tokens", build_mixture_targets("topic"), MIXTURE_SHARE
    )
    return mixture.with_probability(doc_stats).withColumn(
        "sampled", is_sampled("probability")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, returning doc_id, held_out, lang_pred and score."""
    held_out = is_language_holdout()
    identifier = LanguageIdentifier.fit(
        load(spark, data_dir, "documents").where(~held_out)
    )
    prediction_col = identifier.identify("text").alias("guess")
    predictions = load_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), prediction_col
    )
    return predictions.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def packed_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip the corpus through bit-packed token files, returning doc_id, start, n_tokens and ids_crc32."""
    tokenizer = Tokenizer.load(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    output_dir = new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        load(spark, data_dir, "documents"), output_dir, tokenizer, END_ID
    )
    stored_tokens = token_store.read_tokens(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
