"""Learn a lexicon of abusive words and word stems from a bounded sample of labelled texts.

There is no built-in word list, so the lexicon fits the languages and slang of the labelled data.
Term frequency is sublinear so that no single text dominates: n occurrences in a text count as
1 + log2(n) *hits*. Terms are selected by thresholds alone, and only those reach the driver.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.tasks import slice_batches, map_batches, map_tiles
from ebbwatch.llm.toxicity_features import SHORTEST_TERM, TokenizedTexts, extract_terms
from ebbwatch.runtime import collect_bounded, materialize_table

SMOOTHING_HITS = 2
MIN_TEXTS = 2
MIN_PRECISION = 0.6
MIN_CREDIT = 0.05

_NON_TOXIC = -1
# Fixed-point scale: hits are summed as integers so that row order cannot affect ties.
_HIT = 1024


def learn_lexicons(
    sample: DataFrame, num_folds: int, max_texts: int
) -> list[dict[str, float]]:
    """Learn terms that indicate toxicity, each with its precision (share of hits in toxic texts).

    ``sample`` has at most ``max_texts`` rows of ``number``, ``text``, ``toxic`` and ``fold``.
    Returns one lexicon per held-out fold, followed by one learned from all texts.
    """
    schema = "term string, fold bigint, text bigint, hits bigint"
    counts = materialize_table(map_batches(sample, _count_terms, schema))
    candidates = _filter_terms_by_precision(counts, num_folds)
    stem_key = F.xxhash64("left_out", F.left("term", F.lit(SHORTEST_TERM))).alias(
        "tile"
    )
    best_terms = map_tiles(
        candidates.select("*", stem_key),
        _select_best_term_per_stem,
        candidates.schema.toDDL(),
    )

    # Split the credit for a text's label among its terms. Harmless words in a heavily duplicated
    # toxic text have high precision, but earn little credit compared with the abusive ones.
    toxic_hits = (
        counts.where(F.col("text") != _NON_TOXIC)
        .join(best_terms, "term")
        .where("fold <> left_out")
    )
    weight = F.col("hits") * F.col("merit")
    credit = weight / F.sum(weight).over(Window.partitionBy("left_out", "text"))
    credit_by_term = toxic_hits.withColumn("credit", credit).groupBy(
        "left_out", "term", "precision"
    )
    selected = credit_by_term.agg(F.avg("credit").alias("credit")).where(
        F.col("credit") >= MIN_CREDIT
    )

    # Credit sums to 1 per text, which bounds the number of terms that can reach the threshold.
    max_terms = (num_folds + 1) * math.ceil(max_texts / (MIN_TEXTS * MIN_CREDIT))
    lexicons = [{} for _ in range(num_folds + 1)]
    for held_out_fold, term, precision, _ in sorted(
        collect_bounded(selected, max_terms, "lexicon terms")
    ):
        lexicons[held_out_fold][term] = precision
    return lexicons


def _filter_terms_by_precision(counts: DataFrame, num_folds: int) -> DataFrame:
    """Return ``precision`` and ``merit`` of terms meeting the thresholds, per ``left_out`` fold."""
    is_toxic = F.col("text") != _NON_TOXIC
    hits = F.col("hits")
    measures = {
        "in_toxic": F.when(is_toxic, hits).otherwise(0),
        "in_clean": F.when(~is_toxic, hits).otherwise(0),
        "texts": is_toxic.cast("int"),
    }
    frequent_terms = (
        counts.where(is_toxic)
        .groupBy("term")
        .count()
        .where(F.col("count") >= MIN_TEXTS)
    )
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    by_fold = counts.join(frequent_terms, "term", "left_semi").withColumns(measures)
    by_fold = by_fold.groupBy("term", "fold").agg(*sum_exprs)
    cv_splits = by_fold.withColumn(
        "left_out", F.explode(F.sequence(F.lit(0), F.lit(num_folds)))
    )
    totals = (
        cv_splits.where("fold <> left_out").groupBy("term", "left_out").agg(*sum_exprs)
    )

    toxic_hits = F.col("in_toxic") / _HIT
    clean_hits = F.col("in_clean") / _HIT
    precision = toxic_hits / (toxic_hits + clean_hits + SMOOTHING_HITS)
    return totals.where(
        (F.col("texts") >= MIN_TEXTS) & (precision >= MIN_PRECISION)
    ).select(
        "term",
        "left_out",
        precision.alias("precision"),
        (toxic_hits - clean_hits).alias("merit"),
    )


def _select_best_term_per_stem(rows: pa.Table, stems: list[slice]) -> pa.RecordBatch:
    """Where one term is a prefix of another, keep the higher ``merit``, or the longer on a tie."""
    terms = rows["term"].to_pylist()
    merits = rows["merit"].to_pylist()
    selected_indices = []
    for stem in stems:
        selected_terms = set()
        covered_prefixes = set()
        indices = range(stem.start, stem.stop)
        for i in sorted(indices, key=lambda i: (-merits[i], -len(terms[i]))):
            prefixes = {terms[i][:length] for length in range(len(terms[i]))}
            if terms[i] not in covered_prefixes and selected_terms.isdisjoint(prefixes):
                selected_indices.append(i)
                selected_terms.add(terms[i])
                covered_prefixes |= prefixes
    return (
        rows.drop_columns("tile")
        .take(selected_indices)
        .combine_chunks()
        .to_batches()[0]
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = TokenizedTexts(batch["text"])
        folds = batch["fold"].to_numpy().astype(np.int64)
        text_ids = np.where(batch["toxic"], batch["number"], _NON_TOXIC).astype(
            np.int64
        )
        for matching_forms, terms in extract_terms(words.forms):
            terms = terms.dictionary_encode()
            form_to_term = np.full(len(words.forms), -1)
            form_to_term[matching_forms] = terms.indices
            term_ids = form_to_term[words.numbers]
            term_text_keys, term_freqs = np.unique(
                (term_ids << 32 | words.text_of)[term_ids >= 0], return_counts=True
            )
            term_ids, row_indices = np.divmod(term_text_keys, 1 << 32)
            hits = np.rint(_HIT * (1 + np.log2(term_freqs))).astype(np.int64)
            term_hits = pa.table(
                {
                    "term": term_ids,
                    "fold": folds[row_indices],
                    "text": text_ids[row_indices],
                    "hits": hits,
                }
            )
            group_keys = ["term", "fold", "text"]
            totals = term_hits.group_by(group_keys, use_threads=False).aggregate(
                [("hits", "sum")]
            )
            columns = [
                terms.dictionary.take(totals["term"]),
                totals["fold"],
                totals["text"],
            ]
            yield from pa.table(
                [*columns, totals["hits_sum"]], term_hits.column_names
            ).to_batches()
