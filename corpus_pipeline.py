"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.blocklist import learn_blocked_words
from gridledger.llm.decontamination import find_leaks, split_items
from gridledger.llm.documents import deduplicate_by_id, read_corpus_table
from gridledger.llm.encoding import tokenizer_path
from gridledger.llm.minhash import find_near_duplicate_groups
from gridledger.llm.packing import tokenize_and_split, pack_pieces
from gridledger.llm.quality import fit_quality_model, score_quality
from gridledger.llm.queries import BYTE_TOKENIZER
from gridledger.llm.substring_dedup import remove_repeated_windows
from gridledger.sources.storage import materialize, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are low quality, abusive or have no words. Rows are scored independently, regardless of id."""
    blocked_words = learn_blocked_words(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return _unnest_row(
        score_quality(
            _nest_row(docs), fit_quality_model(docs), blocked_words=blocked_words
        ).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8, keeping one row with the smallest id in each group.

    Texts without words are kept. Rows with a null id are dropped.
    """
    duplicates = find_near_duplicate_groups(docs, threshold=0.8).filter("NOT kept")
    return deduplicate_by_id(docs).join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each 13-word window from all but the first document that contains it, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and short texts are unchanged. Rows are deduplicated by id.
    """
    deduped = _unnest_row(
        remove_repeated_windows(_nest_row(docs), window=13).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
    )
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, and deduplicate by id. Null texts are kept."""
    leaks = find_leaks(docs, split_items(read_corpus_table(spark, sf_dir, "benchmark")))
    return deduplicate_by_id(docs).join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2048-token sequence.

    A null text yields only the end token. ``packing.assemble_sequences`` combines the pieces into one row per sequence.
    """
    pieces = tokenize_and_split(
        docs, tokenizer_path(BYTE_TOKENIZER), end_id=0, capacity=2048
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), capacity=2048)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage and read back by the next stage."""
    source = docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as scratch:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if previous_docs is not source:
                scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))


def _nest_row(docs: DataFrame) -> DataFrame:
    """Nest the row in a struct so that an operator's outputs cannot overwrite input columns of the same name."""
    nested = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return nested.withColumn("row", F.col("row").withField("text", F.lit("")))


def _unnest_row(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
