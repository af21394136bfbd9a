"""Queries that run the corpus operators with production settings on a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), stored as ``<name>.parquet``.
"""

import warnings
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import block_max_search, quality
from logloom.llm.certified_packing import pack_certified, tokenize_into_pieces
from logloom.llm.lsh_forest import LshForestConfig
from logloom.llm.mixing import MixConfig, explain_mix, cyclic_weights
from logloom.llm.near_duplicates import near_duplicate_groups
from logloom.llm.prefix_counts import with_prefix_counts
from logloom.llm.pseudonyms import pseudonymize
from logloom.llm.token_matrices import MatrixLayout, read_matrices, write_matrices
from logloom.llm.tokenizing import tokenizer_file
from logloom.llm.warc_archive import WarcArchive, header_field
from logloom.workspace import new_workspace_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 50256
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
TOKEN_LIMIT = 512
SEQUENCE_LENGTH = 4096
MIX_CONFIG = MixConfig(cyclic_weights([5, 2, 1]), share=1.0, max_epochs=3)

# Spark config entry for the pseudonymization key. If unset, the public demo key is used, which is
# only suitable for testing and provides no protection.
PSEUDONYM_KEY_CONF = "spark.logloom.pseudonyms.secret"
DEMO_KEY = "logloom trial key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def reference_sql(name: str) -> str:
    """Load the DuckDB reference statement for a query, or for the part expressible in SQL."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)
    if key == DEMO_KEY:
        warnings.warn(
            f"anyone can undo these pseudonyms; set {PSEUDONYM_KEY_CONF}", stacklevel=2
        )
    return key


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents and return each piece's position, plus ``n_sequences`` and ``lower_bound``."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(WORD_TOKENIZER), SEQUENCE_LENGTH, WORD_END_ID
    )
    packing = pack_certified(pieces, SEQUENCE_LENGTH)
    return packing.pieces.select(
        "*",
        F.lit(packing.n_sequences).cast("long").alias("n_sequences"),
        F.lit(packing.lower_bound).cast("long").alias("lower_bound"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then read the records back and return their metadata."""
    archive = WarcArchive(new_workspace_path(spark, "web-archive"))
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive.add_pages(read_table(spark, data_dir, "pages"), captured_at=now)
    header = F.col("header")
    return archive.read(spark).select(
        header_field(header, "Page-Id").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        header_field(header, "Refers-To-Page-Id").cast("long").alias("refers_to"),
        F.octet_length("record").cast("long").alias("record_bytes"),
    )


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed batches of 32 x 2,048 token ids and read them back."""
    path = new_workspace_path(spark, "token-matrices")
    docs = read_table(spark, data_dir, "documents")
    write_matrices(
        docs, path, tokenizer_file(BYTE_TOKENIZER), MatrixLayout(BYTE_END_ID)
    )
    return read_matrices(spark, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 matches of each vector whose id is divisible by 20."""
    vectors = block_max_search.quantize(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    index = block_max_search.build_index(vectors)
    return block_max_search.search(index, vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a group by linking documents that share 80% of their 4-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), LshForestConfig(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 5, 2 and 1."""
    return explain_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, over-limit flag and character count within the limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_prefix_counts(docs, tokenizer_file(BYTE_TOKENIZER), TOKEN_LIMIT).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "chars_in_budget",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree ensemble on the labels and return each document's statistics and prediction."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.score_documents(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and flag the documents that changed."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "text AS original"
    )
    return pseudonymize(docs, pseudonym_key(spark)).selectExpr(
        "doc_id", "text", "NOT text <=> original AS changed"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
