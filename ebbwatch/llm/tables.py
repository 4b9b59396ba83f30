"""Schemas and readers for corpus tables and tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

LAYOUTS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MAX_VOCABULARY_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory with the schema in ``LAYOUTS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast."""
    file = Path(path)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return file.read_bytes()
