"""Clean a corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
stored as Parquet before the next stage reads it.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostar.llm.near_copies import drop_near_copies
from velostar.llm.packing import pack_stage
from velostar.llm.repeats import remove_repeats
from velostar.llm.secret_scan import mask_secrets
from velostar.llm.toxicity import drop_toxic
from velostar.session import work_dir
from velostar.sources.landed import table_path

STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-copies", drop_near_copies),
    ("remove repeated passages", remove_repeats),
    ("mask secrets", mask_secrets),
    ("pack sequences", pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return what the last one made."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
