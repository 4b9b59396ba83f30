"""Prefix filtering to separate documents that look similar only because of shared boilerplate.

Sort shingles by ascending document frequency. Two sets with Jaccard similarity t share a shingle
among the first n - ceil(t n) + 1 of each (Chaudhuri, Ganti and Kaushik, 2006). Boilerplate sorts
last in that order. Bucketing on these *prefixes* therefore misses no similar pair, and a document
with enough unique text is not assigned to any bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.pieces import lengths_to_offsets
from ebbwatch.llm.shingles import shingle_sets
from ebbwatch.llm.tasks import make_arrow_udf
from ebbwatch.runtime import broadcast_if_small, materialize_table


def compute_prefix_buckets(
    texts: DataFrame, shingle_words: int, threshold_percent: int
) -> DataFrame:
    """Return (``bucket``, ``text_id``) rows such that any two similar texts share a bucket.

    Shingles that occur in exactly the same texts, such as those of one sentence, map to one bucket.
    """

    def hash_shingles(batch: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(batch, shingle_words)
        hashes = np.concatenate(hash_sets).view(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([*map(len, hash_sets)]), hashes
        )

    shingle_hashes = make_arrow_udf(texts.sparkSession, hash_shingles, "array<bigint>")(
        "text"
    ).alias("own")
    shingle_sets_df = materialize_table(texts.select("text_id", shingle_hashes))
    postings_df = shingle_sets_df.select("text_id", F.size("own").alias("size"), "own")
    postings_df = postings_df.select(
        "text_id", "size", F.explode("own").alias("shingle")
    )
    agg_exprs = F.count("*").alias("holders"), F.bit_xor("text_id").alias("bucket")
    shared_df = materialize_table(
        postings_df.groupBy("shingle").agg(*agg_exprs).where("holders > 1")
    )

    # Unique shingles sort first and yield no pairs, so measure the prefix cutoff from the end.
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "bucket")))["bucket"]
    buckets_by_text = postings_df.join(
        broadcast_if_small(shared_df), "shingle"
    ).groupBy("text_id", "size")
    buckets_by_text = buckets_by_text.agg(rarest_first.alias("shared"))
    min_overlap = F.expr(f"(size * {threshold_percent}L + 99) div 100")
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    return buckets_by_text.select(
        F.explode(F.array_distinct(prefix)).alias("bucket"), "text_id"
    )
