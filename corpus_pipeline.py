"""Convert raw documents to training tokens: toxicity filtering, exact and near deduplication, mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its output is
written to Parquet and read back. Every stage processes full texts regardless of length and returns no rows
for empty input. All stages except the last preserve every input column, regardless of its name.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <tables> <output>

With ``--stages <directory>``, restarting a failed run resumes after the last completed stage.
"""

import argparse
from contextlib import suppress
from functools import partial

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from sojourn import build_session
from sojourn.llm import queries
from sojourn.llm.exact_dedup import drop_exact_duplicates
from sojourn.llm.jaccard_join import drop_near_duplicates
from sojourn.llm.mixing import MIX_POSITION, mix_documents
from sojourn.llm.tables import read_table
from sojourn.scratch import run_stages, scratch_scope

# Session config key. Set it to false on a shared driver so that stages do not trigger GC or trim the native heap.
RELEASE_MEMORY = "spark.sojourn.pipeline.releaseMemory"


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Rows are scored independently, so duplicate rows get the same result. Null text is scored as empty text, and
    rows scoring exactly at the threshold are dropped. If there are no labels, all rows are kept.
    """
    return _release_memory(queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs))


def dedupe_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical or differ only in whitespace.

    Keeps the longest document, breaking ties by smallest id (nulls last). Null, empty and blank texts are
    treated as duplicates of each other. Identical rows are also deduplicated.
    """
    return _release_memory(drop_exact_duplicates(docs))


def dedupe_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates.

    Keeps the smallest id (nulls last) and one copy of identical rows. Null texts and texts with no words are
    always kept.
    """
    return _release_memory(drop_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion and add a ``mix_position`` column.

    Null is treated as a separate source. Duplicate rows and rows with a null id count as distinct documents.
    Texts with no words are dropped, and one document per source may be truncated.
    """
    return _release_memory(mix_documents(docs, queries.assign_cyclic_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece token ids, verify them by decoding, and keep ``mix_position`` if present.

    Null and empty texts produce no tokens. Rows with a null document id and duplicate rows are preserved.
    """
    return _release_memory(
        queries.encode_and_verify_pieces(
            docs, keep=[name for name in docs.columns if name == MIX_POSITION]
        )
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", dedupe_exact),
    ("ngram_jaccard_join", dedupe_near),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``. Sort the result by ``mix_position`` for the mixed order.

    Only the final output is retained, in ``stages_dir`` if provided. See ``run_stages`` for how runs resume.
    """
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(read_table(spark, sf_dir, "documents"), stages, stages_dir)


def _release_memory(df: DataFrame) -> DataFrame:
    """Release the shuffle files and memory used to prepare ``df``, then return it unchanged.

    Spark detects unused shuffles only during garbage collection, which it triggers every 30 minutes. JIT
    compilation of its planner also leaves hundreds of megabytes freed but not returned to the OS.
    """
    spark = df.sparkSession
    if spark.conf.get(RELEASE_MEMORY, "true") == "true":
        spark._jvm.System.gc()
        # Best effort: not every JVM supports this command, and correctness does not depend on it.
        with suppress(Py4JError):
            _trim_native_heap(spark)
    return df


def _trim_native_heap(spark: SparkSession) -> None:
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Py4J cannot access the MBean server's implementation class, so invoke it through its public interface.
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder for the encoded documents, in the order of the mix"
    )
    parser.add_argument(
        "--stages",
        help="shared folder for the stages' results, from which a later run can resume",
    )
    options = parser.parse_args()
    session = build_session()
    with scratch_scope(session):
        run(session, options.tables, options.stages).orderBy(
            MIX_POSITION
        ).write.parquet(options.output)
