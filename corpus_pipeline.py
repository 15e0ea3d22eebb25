"""Convert raw documents to packed training sequences in five stages.

    spark-submit --py-files starsift.zip corpus_pipeline.py TABLES OUTPUT

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `documents` and `labels` tables.
Each stage's output is materialized as Parquet and read by the next, so losing an executor only
requires recomputing some tasks of a single stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.queries import plan_standard_mix, pack_standard_sequences
from starsift.llm.secret_scan import fit_secret_scanner
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.tables import read_table, read_toxicity_examples
from starsift.llm.toxicity import fit_toxicity_model
from starsift.sources.files import join_path
from starsift.sources.parquet import write_table
from starsift.sources.scratch import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null texts, empty texts and duplicates are kept."""
    return fit_toxicity_model(docs, read_toxicity_examples(spark, sf_dir)).drop_toxic(
        docs
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per group.

    Texts without words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with `[REDACTED]`. No rows are dropped, and null text stays null."""
    return _refresh_n_chars(
        docs.withColumn("text", fit_secret_scanner(docs).redacted("text"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, keep, truncate or drop documents to meet each source's target word count.

    Upsampled documents keep their ids. Null is treated as its own source, and texts without words
    are dropped.
    """
    return _refresh_n_chars(plan_standard_mix(docs).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Null text is treated as empty."""
    return pack_standard_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage writes a new directory under `output_dir`, which defaults to scratch space.
    """
    output_dir = output_dir or scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), join_path(output_dir, name))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the text if the column is present."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the results of the stages")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
