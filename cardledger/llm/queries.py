"""Queries that run each corpus operator with production settings on the tables in a data directory.

Results contain hashes instead of texts and token ids, so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import (
    bpe,
    exact_dedup,
    html_text,
    jaccard_join,
    packing,
    repeated_spans,
    secret_scan,
    sharding,
    toxicity,
    vector_search,
)
from cardledger.llm.columns import text_or_empty
from cardledger.session import repartition_small_scan

NEIGHBOURS = 5
QUERY_STRIDE = 50
COMPONENT_SCALE = 256
SHARDS = 24
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 1


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_and_repartition(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Load a table, repartitioning by its first column if it has too few files to use all cores."""
    df = load_table(spark, data_dir, table_name)
    return repartition_small_scan(df, df.columns[0])


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of roughly equal byte size."""
    size = sharding.stored_size().alias("size")
    checksum = F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32")
    keep_cols = ["doc_id", size, checksum, F.lit("bytes").alias("law")]
    sharded_df = sharding.assign_shards(
        load_table(spark, data_dir, "documents"), SHARDS, keep=keep_cols
    )
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    duplicates_df = exact_dedup.find_exact_duplicates(
        load_table(spark, data_dir, "documents")
    )
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, both pattern matches and random-looking tokens."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize_spans(filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels_df = load_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(load_table(spark, data_dir, "documents"), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the one-third held out from training."""
    docs_df = load_and_repartition(spark, data_dir)
    model = toxicity_model(spark, data_dir)
    scored_df = toxicity.score(
        docs_df, model, keep=["doc_id", _is_held_out().alias("held_out")]
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    docs_df = load_and_repartition(spark, data_dir)
    return bpe.encode_and_decode(docs_df, bpe.load_tokenizer(), keep=["doc_id"]).select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_into_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that each fit in a training sequence."""
    encoded_df = bpe.encode(docs_df, bpe.load_tokenizer(), keep=["doc_id"])
    return packing.split_into_pieces(encoded_df, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position."""
    pieces_df = tokenize_into_pieces(load_and_repartition(spark, data_dir))
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack(checksums_df, SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer-quantized inner product."""

    def quantize(component: Column) -> Column:
        return F.when(
            ~F.isnan(component), F.floor(component.cast("double") * COMPONENT_SCALE)
        )

    vectors_df = load_table(spark, data_dir, "embeddings")
    vectors_df = vectors_df.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.search(
        vector_search.build_approximation_file(vectors_df), queries_df, NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = load_and_repartition(spark, data_dir, "pages")
    texts_df = html_text.extract_main_text(pages_df, keep=["page_id", "url"])
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join.cluster_near_duplicates(load_and_repartition(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and return per-document statistics."""
    size = F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    docs_df = load_and_repartition(spark, data_dir)
    return repeated_spans.remove_repeated_spans(docs_df, keep=["doc_id", size]).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
