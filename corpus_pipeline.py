"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its
output is materialized as Parquet in the shared directory and read back as the next stage's
``docs``, so losing an executor only requires recomputing part of one stage.

All stages except the last return the ``documents`` schema and drop any extra columns. Empty input
produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import mixing, personal_data
from ebbwatch.llm.byte_pairs import BytePairCodec
from ebbwatch.llm.near_duplicates import drop_near_duplicates
from ebbwatch.llm.queries import BYTE_PAIR_RANKS, standard_mix_plan
from ebbwatch.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, tokenizer_path
from ebbwatch.llm.toxicity import fit_toxicity
from ebbwatch.runtime import materialize_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the corpus's ``labels`` table.

    Only the text is scored, so duplicate rows get the same result, and null is treated as empty.
    A score equal to the threshold is toxic. If either class has no labels, no rows are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates.

    Documents with no words or no id are not clustered. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``; adjust ``n_chars`` by the length change.

    No rows are dropped. Rows with no detected PII, including those with null text, are unchanged.
    """
    with_length = docs.select(
        *DOCUMENT_COLUMNS, F.length("text").alias("length_before")
    )
    redacted = personal_data.fit_and_redact(with_length)
    delta = F.coalesce(F.length("text") - F.col("length_before"), F.lit(0))
    return redacted.withColumn("n_chars", F.col("n_chars") + delta).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, to match the target source weights.

    Null is treated as its own source. Documents with no words contribute nothing and are dropped.
    Duplicate rows count as separate documents. Tied quotients go to the source that sorts first.
    """
    sized = docs.select(*DOCUMENT_COLUMNS, mixing.word_count("text").alias("size"))
    return mixing.mix_documents(
        sized, standard_mix_plan, identity=("doc_id", "text")
    ).drop("size")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning ``token_ids``, ``n_tokens`` and the decoded ``text``.

    Null text yields no tokens and decodes to an empty string. Duplicate rows are kept and get the
    same token ids. When merges have equal rank, the leftmost is applied first.
    """
    codec = BytePairCodec(spark, tokenizer_path(BYTE_PAIR_RANKS))
    encoded = docs.select(
        "doc_id", "lang", "source", codec.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        F.col("trip.decoded").cast("string").alias("text"),
        "lang",
        "source",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.col("trip.ids").alias("token_ids"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("byte_pairs", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
