"""Queries that run each operator with its production settings on a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.llm.embedding_dedup import find_near_duplicate_vectors
from caskline.llm.encoding import resolve_tokenizer_path
from caskline.llm.line_dedup import dedupe_lines
from caskline.llm.minhash import MinHashConfig, find_near_duplicates
from caskline.llm.mixing import plain_text_ratio, plan_mix, round_robin_weights
from caskline.llm.neighbours import find_nearest_neighbours
from caskline.llm.packing import tokenize_and_chunk, pack_chunks
from caskline.llm.quality import fit_quality_model, score_quality
from caskline.llm.token_counts import count_tokens
from caskline.llm.token_store import write_token_store
from caskline.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from caskline.session import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a training mix with a budget equal to the corpus size and at most three epochs per source."""
    weighting = round_robin_weights(SOURCE_WEIGHTS)
    return plan_mix(
        documents, weighting, quality=plain_text_ratio(), budget_share=1, max_epochs=3
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with its token ids replaced by a checksum."""
    chunks = tokenize_and_chunk(
        documents, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, CONTEXT_TOKENS
    )
    return pack_chunks(_with_checksum(chunks), CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_mix_plan(read_table(spark, data_dir, "documents")).drop("text_hash")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read each document back with a checksum of its ids."""
    documents = read_table(spark, data_dir, "documents")
    store = write_token_store(
        documents,
        new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return _with_checksum(store.documents())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(min_similarity=0.85)
    ).drop("text_hash")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label, using a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th vector, excluding the vector itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into context-length sequences using best-fit bin packing."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    with_counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rules_df(spark, URL_RULES)).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained with a third of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_quality(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
