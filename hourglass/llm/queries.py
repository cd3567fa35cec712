"""The operators of this package applied to whole tables.

Each function takes a session and the folder of the Parquet tables
(documents, labels, pages, embeddings, benchmark) and returns one row per
document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    phrase_dedup,
    set_join,
    suffix_dedup,
    token_table,
    toxicity,
    url_filter,
    vector_join,
    whitening,
)
from hourglass.sources.scratch import Scratch

# What URLs are judged by before any mined rule: the longest that fits wins.
LISTED_URLS = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold_of(doc_id: Column, n_folds: int) -> Column:
    """A document's part in a split that depends on its id alone."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(n_folds))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written in packed form and read back with their checksums."""
    table = Scratch(spark, "token_ids").save(token_table.token_table(read(spark, folder, "documents"), tokenizer_file()))
    return token_table.read_token_table(table)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Lexicon and weights learned from `docs` by those of `labels` outside the held-out third."""
    known = labels.where(F.col("toxic").isNotNull() & (fold_of(F.col("doc_id"), 3) != 1))
    # Choosing labels before they meet the texts keeps most texts out of the join.
    chosen = toxicity.sampled(known.select("doc_id", "toxic"))
    scratch = Scratch(docs.sparkSession, "toxicity")
    examples = scratch.save(docs.select("doc_id", "text").join(chosen, "doc_id"))
    model = toxicity.fit_toxicity(examples)
    scratch.drop(examples)
    return model


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out third."""
    docs = read(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
        *toxicity.FEATURES,
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark phrases cover, and the items they come from."""
    hits = decontamination.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    n_hit = decontamination.n_hit_words(F.col("spans"))
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    docs = read(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    predicted = language.predict_language(docs, language.learn_profiles(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which listed rule."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, LISTED_URLS).select("page_id", "host", "path", "rule", "verdict", "confidence")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    docs = read(spark, folder, "documents")
    sizes = Scratch(spark, "source_mix").save(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.with_copies(sizes, mixing.mix_plan(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("n_copies") * F.col("size")).alias("taken"), "source")


def recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that occur more than once, by document and place."""
    return suffix_dedup.recurring_passages(read(spark, folder, "documents"))


def phrase_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages of 35 or more words that recur."""
    return phrase_dedup.remove_recurring(read(spark, folder, "documents")).drop("kept")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies each embedding has, and which one stays of each group."""
    return vector_join.near_vectors(read(spark, folder, "embeddings"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are nearly the same."""
    return set_join.near_duplicates(read(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along the four directions in which they vary most, scaled to equal variance."""
    vectors = read(spark, folder, "embeddings")
    fitted = whitening.fit_whitening(vectors)
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained]).cast("array<double>")
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the lines that ten or more documents share."""
    judged = line_dedup.without_common_lines(read(spark, folder, "documents"))
    return judged.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
