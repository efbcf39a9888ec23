"""Jobs that run each corpus operator on the full tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from plantseries.llm.backoff_lm import score_corpus
from plantseries.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from plantseries.llm.common.scratch import materialise
from plantseries.llm.common.skew import with_rank
from plantseries.llm.common.tokens import (
    DocumentEncoder,
    token_count,
    get_vocabulary_path,
    with_token_ids,
)
from plantseries.llm.embedding_dedup import find_near_duplicate_vectors
from plantseries.llm.line_dedup import remove_repeated_runs
from plantseries.llm.minhash_dedup import find_near_duplicate_documents
from plantseries.llm.neighbours import find_nearest_neighbours
from plantseries.llm.packing import split_into_chunks, pack_chunks
from plantseries.llm.sharding import (
    SlotMapStore,
    document_size,
    plan_shards,
    rebalance,
    write_shards,
)
from plantseries.llm.token_store import read_token_store, write_token_store
from plantseries.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from plantseries.sources.versions import VersionedDirectory
from plantseries.workspace import output_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# End-of-document token ids for packed sequences and the token store, respectively.
PACKED_EOS_ID = 2
STORED_EOS_ID = 1
# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.9 and mark the first of each cluster as kept."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a packing plan for 4,096-token sequences, with each chunk's position and token id checksum."""
    return pack_chunks(
        build_chunks_with_checksums(
            read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("token_ids")
    )


def build_chunks_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk documents for packing, adding an ``ids_crc32`` checksum to each chunk."""
    encoder = DocumentEncoder.from_file(
        get_vocabulary_path(WORD_VOCABULARY, tokenizer_dir), PACKED_EOS_ID
    )
    chunks = split_into_chunks(
        with_token_ids(documents.select("doc_id", "text"), encoder)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_shards: int = 8,
) -> DataFrame:
    """Write the documents to ``shards`` balanced by byte size and return a manifest of shard assignments.

    If the output directory already contains a ``slot_map``, it is rebalanced and saved as a new version.
    In the manifest, ``slot`` is a document's position within its shard and ``law`` is the balancing metric.
    ``grown_shard`` is null because a document's shard after scaling out depends on all other documents.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    output_path = output_folder(spark, output_dir)
    map_store = SlotMapStore(spark, f"{output_path}/slot_map")
    previous_map = map_store.load()
    slot_map = (
        rebalance(documents, previous_map, n_shards)
        if previous_map
        else plan_shards(documents, n_shards)
    )
    with VersionedDirectory(spark, f"{output_path}/shards").writing(
        note={"slot_map": map_store.save(slot_map)}
    ) as target:
        written = write_shards(documents, slot_map, target)

    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    manifest = materialise(
        written.select(
            "doc_id", document_size().alias("size"), checksum, "shard", "virtual_slot"
        )
    )
    return with_rank(
        manifest, "shard", ["virtual_slot", "doc_id", "text_crc32"], "slot"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later duplicates of runs of three lines or 50 words, and report each document's removed lines."""
    return remove_repeated_runs(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingle Jaccard similarity >= 0.75 and mark the first of each cluster as kept."""
    return find_near_duplicate_documents(
        read_corpus_table(spark, data_dir, "documents")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each one whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 100 == 0)
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a leave-one-out trigram model; perplexity is high for junk and low for duplicates."""
    return score_corpus(read_corpus_table(spark, data_dir, "documents"))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out for model evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, train_toxicity_model(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on the labelled documents in a data directory, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def store_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to the binary ``tokens`` store, then read it back and return their offsets and checksums."""
    encoder = DocumentEncoder.from_file(
        get_vocabulary_path(WORD_VOCABULARY, tokenizer_dir), STORED_EOS_ID
    )
    path = f"{output_folder(spark, output_dir)}/tokens"
    write_token_store(read_corpus_table(spark, data_dir, "documents"), path, encoder)
    stored = read_token_store(spark, path)
    return stored.select(
        "doc_id",
        "start",
        token_count().alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and return digests for verifying that it is lossless."""
    tokenizer = ByteBpe.from_file(get_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded = encode_texts(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        tokenizer,
    )
    return decode_tokens(encoded.drop("text"), tokenizer).select(
        "doc_id",
        token_count().alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = (
    classify_toxicity,
    deduplicate_lines,
    deduplicate_documents,
    deduplicate_embeddings,
    search_embeddings,
    score_fluency,
    pack_documents,
    shard_documents,
    store_tokens,
    encode_and_decode,
)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
