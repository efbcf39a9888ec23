"""Build packed training sequences from raw documents, removing toxic texts, repeated line runs and near duplicates.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but
the last preserve their input columns, regardless of name. Texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, size, struct, when

from plantseries.llm import jobs
from plantseries.llm.common.scratch import materialise
from plantseries.llm.line_dedup import WHITE_SPACE, remove_repeated_runs
from plantseries.llm.minhash_dedup import drop_near_duplicates
from plantseries.llm.packing import pack_chunks
from plantseries.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled examples in ``sf_dir``.

    Scores depend only on the text, so duplicate rows are treated alike. Null and empty texts get the lowest score.
    """
    scored_df = score_toxicity(
        docs.select("text", struct("*").alias("row")),
        jobs.train_toxicity_model(spark, sf_dir),
    )
    return scored_df.where(col("score") < jobs.TOXICITY_THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first occurrence, and drop documents left blank.

    Texts that were already null or blank are kept. ``n_chars`` is updated for modified texts. Rows with
    the same id and text count as one document, and null ids are ordered last.
    """
    deduped_df = remove_repeated_runs(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    is_modified = size("removed_lines") > 0
    filtered_df = deduped_df.where(
        ~is_modified | (btrim("text", lit(WHITE_SPACE)) != "")
    )
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    return filtered_df.select(*(expr.alias(name) for name, expr in columns.items()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, plus all unclustered documents.

    Null or blank texts and rows with a null id are never clustered. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, each with its token ids and position in a packed sequence.

    Every row is packed, even with a null id. A null or empty text yields one chunk containing only the end token.
    """
    chunks_df = pack_chunks(jobs.build_chunks_with_checksums(docs))
    return chunks_df.select(*chunks_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result to shared storage before the next stage."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
