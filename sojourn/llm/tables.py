"""Read a corpus from a directory of Parquet tables and locate its tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "conversations": "conv_id long, turn long, role string, text string",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
