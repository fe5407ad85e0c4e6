"""A training corpus from raw documents: clean, deduplicated, free of benchmarks and personal data, and mixed.

Each stage takes (spark, docs, data_dir) and gets all that the stage before it kept. ``docs`` has the columns
doc_id, text, lang, source and n_chars; all stages but the last return the same columns. Every stage accepts an
empty table, null or empty texts, and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetlake.llm.decontaminate import benchmark_leaks
from facetlake.llm.mixture import mix_sources
from facetlake.llm.personal_data import find_personal_data, fit_secrets, redact
from facetlake.llm.simhash import simhash_groups
from facetlake.llm.toxicity import learn_toxicity, score_toxicity
from facetlake.session import stash
from facetlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a model learned from the labelled ones."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked: that with the smallest id.

    Of rows with the same id one stays. Rows without an id are kept if any has a text of its own.
    """
    groups = simhash_groups(docs, shingle_words=3, max_bits=3)
    first = groups.where("component_id is null or component_id = doc_id").select(F.col("doc_id").alias("kept_id"))
    kept = docs.select(F.struct("*").alias("doc")).join(first, F.col("doc.doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    text = F.xxhash64("doc.text")
    rows = Window.partitionBy(F.coalesce("doc.doc_id", text)).orderBy(text)
    return kept.withColumn("copy", F.row_number().over(rows)).where("copy = 1").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, neither as it is nor with other numbers, names or units.

    Rows without an id are told apart by their text.
    """
    key = F.coalesce("doc_id", F.xxhash64("text"))
    leaks = benchmark_leaks(docs.select(key.alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaked = leaks.select(F.col("doc_id").alias("key")).distinct()
    return docs.select(F.struct("*").alias("doc"), key.alias("key")).join(leaked, "key", "left_anti").select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by what kind they are."""
    found = find_personal_data(docs, fit_secrets(docs))
    hidden = found.withColumn("text", redact(F.col("text"), F.col("personal")))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blocks of text by output shard, sources weighing 3, 1 and 2 in turn, one and a half times the corpus in all."""
    return mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2)[0]


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written to the checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, data_dir), name)
    return docs
