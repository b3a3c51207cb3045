"""A five-stage pipeline from raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes all of ``docs``. The directory ``sf_dir`` holds
the ``documents`` and ``labels`` used to train the two classifiers. All stages but the last preserve their input
columns, including any extra ones, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from airledger.llm import queries
from airledger.llm.frames import unused_column_name
from airledger.llm.language_id import filter_by_language_score
from airledger.llm.line_dedup import remove_boilerplate
from airledger.llm.minhash import drop_near_duplicates
from airledger.llm.packing import pack_pieces
from airledger.llm.quality import filter_by_quality_score
from airledger.session import new_scratch_path


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't mostly in one of the corpus languages, such as those with null text or no letters."""
    return filter_by_language_score(
        docs, queries.fit_corpus_language_filters(spark, sf_dir)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as an empty string."""
    return filter_by_quality_score(
        docs, queries.fit_corpus_quality_model(spark, sf_dir), queries.MIN_SCORE
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` where the text changed. No rows are dropped."""
    count_col = unused_column_name(docs, "n_dropped_lines")
    stripped = remove_boilerplate(docs, count_col=count_col)
    n_chars = when(col(count_col) > 0, length("text")).otherwise(col("n_chars"))
    return stripped.withColumn("n_chars", n_chars).drop(count_col)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents that share 80% of their five-word shingles.

    Duplicate rows are kept once. Documents with no words or a null id never match and are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum, and its position in a training sequence.

    Null or empty text yields one piece holding the end-of-document id. Every row is packed, including duplicates.
    `airledger.llm.packing.assemble_sequences` combines the pieces into one row per sequence.
    """
    packed = pack_pieces(queries.tokenize_into_pieces(docs), queries.SEQUENCE_LENGTH)
    return packed.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", filter_language),
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("minhash_dedup", deduplicate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result.

    Each stage's result is written as Parquet under ``output_dir``, by default a new directory in the cluster's
    shared scratch space, and read back as the next stage's input.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
