"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Cheap filters run first to reduce the input to
the expensive substring deduplication. Document-level deduplication must also run before that
stage, which would otherwise remove every copy of a duplicated text instead of keeping one.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch import build_session
from knockwatch.llm.corpus import load
from knockwatch.llm.exact_dedup import drop_exact_duplicates
from knockwatch.llm.quality import drop_low_quality
from knockwatch.llm.queries import packing_layout
from knockwatch.llm.repeats import remove_repeats
from knockwatch.llm.simhash import drop_near_duplicates
from knockwatch.sources.scratch import RotatingScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return drop_low_quality(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (lowest id on ties)."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of SimHashes linked by a Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring and drop documents that become empty."""
    deduped_df = remove_repeats(docs, min_bytes=200)
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position; null text counts as empty."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    scratch_tables = RotatingScratchTables(spark, "pipeline")
    for _, apply_stage in STAGES:
        docs = scratch_tables.stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the layout of the sequences, as Parquet"
    )
    args = parser.parse_args()
    run_pipeline(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
