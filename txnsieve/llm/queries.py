"""Queries that run the corpus operators on the full tables in a data directory. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from txnsieve.llm.decontamination import with_benchmark_overlap
from txnsieve.llm.fingerprints import compute_sketch
from txnsieve.llm.html_text import extract_main_text
from txnsieve.llm.language import fit_language_model
from txnsieve.llm.line_dedup import drop_repeated_lines
from txnsieve.llm.near_duplicates import near_duplicate_classes
from txnsieve.llm.packing import pack_documents
from txnsieve.llm.secret_samples import bootstrap_samples
from txnsieve.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    RANDOM_KIND,
    fit_randomness_model,
    find_secret_spans,
)
from txnsieve.llm.tables import read_benchmark, read_corpus
from txnsieve.llm.token_counts import count_tokens
from txnsieve.llm.token_files import read_token_files, write_token_files
from txnsieve.llm.tokenizer import BroadcastTokenizer, tokenizer_path
from txnsieve.operators.evaluation import with_columns_evaluated_once
from txnsieve.workspace import new_run_path

EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 2048


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, with a `keep` flag marking the class representative."""
    classes = near_duplicate_classes(read_corpus(spark, data_dir))
    return classes.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or piece of a long document, in the packed training sequences."""
    return pack_documents(
        read_corpus(spark, data_dir), BroadcastTokenizer(spark, tokenizer_path())
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a scaled sketch per document, for estimating resemblance and containment without the text."""
    return read_corpus(spark, data_dir).select(
        "doc_id", compute_sketch("text").alias("sketch")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and the matched benchmark items."""
    overlaps = with_benchmark_overlap(
        read_corpus(spark, data_dir), read_benchmark(spark, data_dir)
    )
    num_hits = size("overlap.hit_words").cast("long")
    item_ids = col("overlap.item_ids")
    return overlaps.select(
        "doc_id",
        "overlap.n_words",
        num_hits.alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (num_hits > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus from each document, and report how many were removed."""
    return drop_repeated_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, and read back each document's offset, length and checksum."""
    path = new_run_path(spark, "token-files")
    write_token_files(
        read_corpus(spark, data_dir),
        path,
        BroadcastTokenizer(spark, tokenizer_path()),
        EOS_TOKEN_ID,
    )
    tokenized_docs = read_token_files(spark, path, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of known-pattern spans, and all spans, including random-looking ones."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = fit_randomness_model(bootstrap_samples(docs))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("found", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_columns_evaluated_once(
        docs, found=find_secret_spans(col("text"), model)
    ).select(
        "doc_id",
        *map(count_spans, KNOWN_SECRET_PATTERNS),
        sha2(
            serialize_spans(
                F.filter("found", lambda span: span["kind"] != RANDOM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        serialize_spans(col("found")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training for evaluation."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    counts = count_tokens(
        read_corpus(spark, data_dir), BroadcastTokenizer(spark, tokenizer_path())
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
