"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back,
so executor loss does not recompute completed stages and an interrupted run can be resumed. Every
stage except the last returns documents.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import quality
from logloom.llm.mixing import mix
from logloom.llm.near_duplicates import drop_near_duplicates
from logloom.llm.pseudonyms import pseudonymize
from logloom.llm.queries import MIX_CONFIG, pack_documents, pseudonym_key, read_table
from logloom.session import build_session
from logloom.sources import files
from logloom.workspace import new_workspace_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by fixed quality rules and a tree model trained on the ``labels`` table."""
    return quality.filter_by_quality(
        docs, quality.train(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of 5-word shingles)."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, adjusting ``n_chars`` when a new month name changes the text length."""
    n_chars = F.col("n_chars")
    text_length = F.coalesce(F.length("text"), F.lit(0))
    pseudonymized_df = pseudonymize(
        docs.withColumn("n_chars", n_chars - text_length), pseudonym_key(spark)
    )
    return pseudonymized_df.withColumn("n_chars", n_chars + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words."""
    return mix(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, including upsampled copies, into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Stage tables are kept in ``output_dir``, which defaults to a new directory on shared storage.
    The chunks reference the texts in its ``mixing`` table. Each table is staged and renamed only
    once complete, so ``resume`` continues a run on the same input after the last completed stage.
    """
    output_dir = output_dir or new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = f"{output_dir}/{name}"
        staging_path = f"{output_dir}/_{name}-{uuid4().hex}"
        if not files.exists(spark, table_path):
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.rename(spark, staging_path, table_path)
            # Any existing downstream table was built from different input and is now stale.
            resume = False
        elif not resume:
            raise FileExistsError(f"{table_path} is left from an earlier run")
        docs = spark.read.parquet(table_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' tables")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages finished there"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output, options.resume)


if __name__ == "__main__":
    main()
