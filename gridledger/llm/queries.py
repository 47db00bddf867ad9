"""Predefined queries that each apply one operator to the full corpus in a directory of tables.

They return digests instead of texts and token ids, so that runs can be compared row by row. Tokenizer files are loaded
from the directory given by ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.blocklist import learn_blocked_words
from gridledger.llm.decontamination import mark_contaminated, split_items
from gridledger.llm.documents import read_corpus_table, text_bytes
from gridledger.llm.embedding_dedup import find_near_duplicate_vectors
from gridledger.llm.encoding import tokenizer_path
from gridledger.llm.minhash import find_near_duplicate_groups
from gridledger.llm.packing import tokenize_and_split, pack_pieces
from gridledger.llm.quality import fit_quality_model, score_quality
from gridledger.llm.sharding import assign_shards
from gridledger.llm.substring_dedup import remove_repeated_windows
from gridledger.llm.suffix_dedup import remove_repeated_bytes
from gridledger.llm.token_files import read_token_files, write_token_files
from gridledger.sources.storage import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on the corpus's own weak labels, and flag whether to keep it.

    The ``labels`` table is used only to learn the blocked words. Its quality labels are never used.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    blocked_words = learn_blocked_words(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    scored = score_quality(docs, fit_quality_model(docs), blocked_words=blocked_words)
    return scored.select("doc_id", "kept", "quality_score", "abusive")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence and offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, tokenizer_path(BYTE_TOKENIZER), end_id=0, capacity=2048
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token files, read them back and return a summary of each document."""
    output_dir = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    items = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    marked = mark_contaminated(read_corpus_table(spark, data_dir, "documents"), items)
    return marked.select(
        "doc_id", "contaminated", "item_ids", "question_overlap", "answer_overlap"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and component at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and return a summary of each remaining text."""
    deduplicated = remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return a summary of each remaining text."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_length=400
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts and the same source distribution."""
    content = F.coalesce(text_bytes(), F.lit(b""))
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(digests, shards=16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )
