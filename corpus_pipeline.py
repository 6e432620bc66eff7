"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns, regardless of
their names. All stages accept an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from txnsieve.llm.decontamination import drop_contaminated
from txnsieve.llm.language import drop_unidentified, fit_language_model
from txnsieve.llm.line_dedup import drop_repeated_lines
from txnsieve.llm.near_duplicates import drop_near_duplicates
from txnsieve.llm.packing import pack_documents
from txnsieve.llm.tables import read_benchmark, read_corpus, materialize
from txnsieve.llm.tokenizer import BroadcastTokenizer, tokenizer_path
from txnsieve.session import build_session
from txnsieve.workspace import scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents that match no known language.

    Texts that are null or contain no letters are also dropped. Unlabelled documents are scored like any
    other, but if no document is labelled, no language is known and the result is empty.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen earlier in the corpus, update `n_chars`, and drop documents that lose every line.

    Duplicate rows are collapsed into one. Null and blank texts have no lines to remove and are kept.
    """
    metadata = struct("*").withField("text", lit(None).cast("string")).alias("others")
    deduped_df = drop_repeated_lines(docs.select("doc_id", "text", metadata)).filter(
        "n_lines_kept > 0 OR n_lines_removed = 0"
    )
    row = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest `doc_id` per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, each followed by an EOS token, into training sequences. Return one row per document chunk."""
    return pack_documents(docs, BroadcastTokenizer(spark, tokenizer_path()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch(spark, "corpus-pipeline") as workspace:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), workspace)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the data folder, with the documents and the benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder that gets the result of every stage"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    docs = read_corpus(spark, args.data)
    for name, stage in STAGES:
        stage(spark, docs, args.data).write.parquet(f"{args.output}/{name}")
        docs = spark.read.parquet(f"{args.output}/{name}")


if __name__ == "__main__":
    main()
