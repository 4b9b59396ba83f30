"""Queries that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``.

The results are audit tables, with counts and checksums instead of texts and token ids.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import (
    lexical_search,
    mixing,
    neighbours,
    personal_data,
    sharding,
    token_files,
)
from ebbwatch.llm.byte_pairs import BytePairCodec
from ebbwatch.llm.near_duplicates import find_near_duplicates
from ebbwatch.llm.periodic_runs import collapse_runs, most_repeated_run
from ebbwatch.llm.personal_data_rules import HIGH_CONFIDENCE_PATTERNS
from ebbwatch.llm.repeated_passages import remove_repeats
from ebbwatch.llm.spans import record
from ebbwatch.llm.tables import read_corpus_table, tokenizer_path
from ebbwatch.llm.toxicity import fit_toxicity
from ebbwatch.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from ebbwatch.llm.vector_duplicates import find_vector_duplicates
from ebbwatch.runtime import materialize_table, new_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 16
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
HITS_PER_ITEM = 10
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = new_scratch_folder(spark, "tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    token_files.write_token_files(docs, path, tokenizer, END_OF_DOCUMENT, by_word=True)
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def standard_mix_plan(sized: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix, cycling through weights 1, 2, 3 in source order."""
    source_stats = mixing.measure_sources(sized)
    return mixing.plan_mix(
        source_stats, dict(zip(source_stats, cycle(SOURCE_WEIGHTS))), shards=NUM_SHARDS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, and its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size = mixing.word_count("text").alias("size")
    doc_sizes_df = materialize_table(docs.select("doc_id", "source", size))
    mixed_df = mixing.mix(doc_sizes_df, standard_mix_plan(doc_sizes_df))
    return mixed_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, tuning pruning on measured recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    index = neighbours.build_index(embeddings)
    return index.search(
        queries, NUM_NEIGHBOURS, index.choose_factor(queries, NUM_NEIGHBOURS)
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BYTE_PAIR_RANKS))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", codec.round_trip("text", packed=True).alias("trip")
    ).select(
        "doc_id",
        F.shiftright(F.octet_length("trip.ids"), 2).cast("bigint").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching site rule or wildcard."""
    classified_df = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "wildcard"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 75% of their 5-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine similarity >= 0.98) and its cluster."""
    return find_vector_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_df = personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        text = F.concat_ws(":", span.kind, span.start, span.end)
        return record(kind=personal_data.kind_index(span), start=span.start, text=text)

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_PATTERNS
        ),
        F.sha2(serialize_spans(filter_by_kind(*HIGH_CONFIDENCE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 16 shards of roughly equal byte size, and list each shard's documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    sharded_df = sharding.shard_documents(docs, NUM_SHARDS)
    return sharding.write_shards(
        sharded_df, new_scratch_folder(spark, "shards")
    ).select(
        "doc_id",
        sharding.text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    scored_df = fit_toxicity(docs, labels.where(~held_out)).score(
        docs.select("doc_id", "text")
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents per benchmark item as candidates for test set contamination."""
    index = lexical_search.build_index(read_corpus_table(spark, data_dir, "documents"))
    return index.search(read_corpus_table(spark, data_dir, "benchmark"), HITS_PER_ITEM)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and digests of runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    runs_df = collapse_runs(docs.select("doc_id", "text"))
    return runs_df.withColumn("top", most_repeated_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicated 200-byte substrings, and a digest of the rest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
