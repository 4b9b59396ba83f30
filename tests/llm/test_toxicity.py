"""Tests for toxicity features, lexicon learning and accuracy on held-out labels.

The insults ("zorp...", "blugg") and the texts containing them are synthetic.
"""

import random
import re
import string
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import queries
from ebbwatch.llm.lexicon import learn_lexicons
from ebbwatch.llm.tables import read_corpus_table
from ebbwatch.llm.toxicity import ToxicitySettings, fit_toxicity
from ebbwatch.llm.toxicity_features import (
    FEATURES,
    LOOKALIKES,
    NEAR_WORDS,
    SECOND_PERSON,
    dense_features,
)
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, words, write_table


def make_toxic_text(seed):
    rng, tokens = random.Random(seed), words(40, seed)
    tokens += [rng.choice(["blugg", f"zorp{suffix}"]) for suffix in words(3, -seed)]
    return " ".join(rng.sample(tokens, len(tokens)))


CORPUS = [
    (i, make_toxic_text(i) if i % 5 == 0 else make_text(40, i)) for i in range(1, 500)
]


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


def test_dense_features():
    texts = [
        "You ZORPER! bl*ugg, z0rpy z.o.r.p.s a b c d e f zorper",
        "blugg bluggs",
        "you",
        None,
    ]
    rows = dense_features(pa.array(texts), {"zorp": 1.0, "blugg ": 0.5})
    first, second = (dict(zip(FEATURES, row, strict=True)) for row in rows[:2])
    assert first == pytest.approx(
        {
            "weighted_lexicon_hits": 4.5,
            "weighted_lexicon_density": 4.5 / 12,
            "lexicon_density": 5 / 12,
            "distinct_lexicon_words": 5,
            "strongest_term": 1,
            "hits_near_second_person": 4,
            "second_person_density": 1 / 12,
            "capital_rate": 7 / len(texts[0]),
            "exclamation_rate": 1 / len(texts[0]),
            "punctuation_rate": 7 / len(texts[0]),
            "obfuscation_rate": 3 / 12,
            "log_words": np.log(13),
        }
    )
    assert (second["lexicon_density"], second["hits_near_second_person"]) == (0.5, 0)
    assert not rows[3].any()


def compute_reference_features(text, lexicon):
    """Compute the expected features of an ASCII text without vectorization."""
    tokens = [word.lower().strip(string.punctuation) for word in text.split()]
    obfuscation_pattern = r"[013457]?[a-z]+([013457@$!*]{1,2}[a-z]+)+|[013457][a-z]{3,}|([a-z][.*_-]){3,}[a-z]"
    obfuscated = [bool(re.fullmatch(obfuscation_pattern, token)) for token in tokens]
    char_map = str.maketrans(LOOKALIKES | dict.fromkeys(".*_-"))
    tokens = [
        token.translate(char_map) if flag else token
        for token, flag in zip(tokens, obfuscated)
    ]

    def get_weight(token):
        matches = [
            t
            for t in lexicon
            if t == f"{token} " or (token.startswith(t) and token != t)
        ]
        return max(map(lexicon.get, matches), default=0)

    def get_char_rate(characters):
        return sum(character in characters for character in text) / max(len(text), 1)

    weights = [get_weight(token) for token in tokens]
    n = max(len(tokens), 1)
    hits = [i for i, weight in enumerate(weights) if weight]
    pronoun_positions = [i for i, token in enumerate(tokens) if token in SECOND_PERSON]
    return [
        sum(weights),
        sum(weights) / n,
        len(hits) / n,
        len({text.split()[i] for i in hits}),
        max(weights, default=0),
        sum(any(abs(i - j) <= NEAR_WORDS for j in pronoun_positions) for i in hits),
        len(pronoun_positions) / n,
        *map(get_char_rate, (string.ascii_uppercase, "!?", string.punctuation)),
        sum(obfuscated) / n,
        np.log1p(len(tokens)),
    ]


def test_dense_features_match_reference_on_random_texts():
    rng = random.Random(1)
    lexicon = {"zorp": 0.9, "zorpest": 1.0, "blugg ": 0.5, "ugh ": 0.7}
    parts = [
        "zorp",
        "Z0RP",
        "est",
        "blugg",
        "bl*ugg",
        "u.g.h.s",
        "ugh",
        "You",
        "du",
        "x",
        "7",
    ]
    parts += [*" " * 12, *"\n!?,@"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2000)]
    expected = [compute_reference_features(text, lexicon) for text in texts]
    np.testing.assert_allclose(dense_features(pa.array(texts), lexicon), expected)


def test_lexicon_includes_all_terms_meeting_thresholds(spark):
    insults = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)][
        :21_000
    ]
    toxic = [" ".join(insults[i : i + 10]) for i in range(0, len(insults), 10)]
    clean = [f"{word}s " * 8 for word in insults]
    rows = [
        (i, text, int(i < 4 * len(toxic))) for i, text in enumerate(4 * toxic + clean)
    ]
    sample_df = create_small_dataframe(
        spark, rows, "number int, text string, toxic int"
    )
    [lexicon] = learn_lexicons(sample_df.withColumn("fold", F.lit(1)), 0, len(rows))
    assert lexicon == pytest.approx({f"{word} ": 4 / 6 for word in insults})


def test_scores_are_calibrated_when_trees_are_underconfident(spark):
    rows = [
        (i, f"{make_text(20, i)} {'blugg' if i % 2 else 'plain'}") for i in range(2000)
    ]
    labels = make_labels_df(
        spark, [(i, int(i % 2 == 1 and i % 20 != 1)) for i, _ in rows]
    )
    stump_settings = ToxicitySettings(trees=1, depth=1)
    model = fit_toxicity(documents(spark, rows), labels, stump_settings)
    scores = dict(
        collect_sorted_rows(model.score(documents(spark, rows[:2])), "doc_id", "score")
    )
    assert scores[0] < 0.01 and scores[1] == pytest.approx(0.9, abs=0.04)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [(1000 + i, f"{make_toxic_text(5)} copy{i}") for i in range(25)]
    labels = [(i, int(i % 5 == 0 or i >= 1000)) for i, _ in CORPUS + near_duplicates]
    labels += [(None, 1), (1, None), (2, 7), (5, 0), (10, 1), (99_999, 1)]
    docs = documents(spark, [*CORPUS, *near_duplicates, CORPUS[0], (None, "x")])
    return fit_toxicity(
        docs.withColumn("toxic", F.lit(1)), make_labels_df(spark, labels)
    )


def test_lexicon_contains_only_insults_despite_near_duplicates(model):
    assert set(model.lexicon) == {"zorp", "blugg "}


def test_unseen_and_edge_case_documents_are_scored_on_text_only(spark, model):
    clean = [
        *EDGE_CASE_TEXTS,
        make_text(40, 9000),
        make_text(40, 9000),
        make_text(200_000, 1),
    ]
    toxic = [
        make_toxic_text(9001),
        f"{make_text(40, 7)} Z0rpish BLUGG!",
        f"{clean[-1]} {make_toxic_text(3)}",
    ]
    docs = documents(spark, [(None, text) for text in clean + toxic])
    docs = docs.withColumns(
        {name: F.lit(5) for name in ("features", "raw", "row", "Score")}
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(clean + toxic)
    for row in scored:
        assert 0 <= row.score <= 1 and row[2:5] == (5, 5, 5)
        assert row.predicted == (row.score >= 0.7) == (row.text in toxic)
    assert model.drop_toxic(docs).columns == docs.columns
    assert model.drop_toxic(docs).count() == len(clean)
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("labels", [[], [(5, 1)], [(1, 0), (5, 1)]])
def test_drops_no_documents_when_labels_are_insufficient(spark, labels):
    docs = documents(spark, CORPUS[:20])
    assert (
        fit_toxicity(docs, make_labels_df(spark, labels)).drop_toxic(docs).count() == 20
    )


def test_max_labelled_rows_limits_training_set(spark):
    labels = make_labels_df(spark, [(i, int(i % 5 == 0)) for i, _ in CORPUS])
    one_row_settings = ToxicitySettings(max_labelled_rows=1)
    assert (
        fit_toxicity(documents(spark, CORPUS), labels, one_row_settings).trees is None
    )


def test_held_out_labels_do_not_affect_any_score(spark, tmp_path_factory):
    def compute_scores(flipped):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        held_out_ids = {i for i, _ in CORPUS if zlib.crc32(b"%d" % i) % 3 == 1}
        labels = [
            (i, 1, int((i % 5 == 0) != (flipped and i in held_out_ids)))
            for i, _ in CORPUS
        ]
        write_table(corpus_dir, "labels", labels)
        scored = collect_sorted_rows(
            queries.toxicity_scores(spark, write_table(corpus_dir, "documents", CORPUS))
        )
        assert {row[0] for row in scored if row[1]} == held_out_ids
        return scored

    assert compute_scores(flipped=False) == compute_scores(flipped=True)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, sample_dir)
        .join(labels, "doc_id")
        .where("held_out")
    )
    toxic, predicted, score = np.array(
        scored_df.select("toxic", "predicted", "score").collect()
    ).T
    assert toxic @ predicted >= 0.9 * predicted.sum()
    assert toxic @ predicted >= 0.75 * toxic.sum()
    assert np.mean((score - toxic) ** 2) < 0.3 * toxic.var()
