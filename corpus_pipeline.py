"""Turn a table of documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame; the next step gets it as a stored table.  All steps but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.best_fit_packing import cut_documents, pack_pieces
from shiftlens.llm.language_profiles import identify_languages, learn_profiles
from shiftlens.llm.order_minhash import near_duplicates
from shiftlens.llm.queries import tokenizer_file
from shiftlens.llm.stored import write_aside
from shiftlens.llm.suffix_trees import remove_repeated_passages

#: Texts less like every known language than this are in none of them.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages.

    Without any labelled text, only documents without letters go.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, profiles, lang_pred="__lang", score="__score")
    return found.where(F.col("__score") >= LEAST_LANGUAGE_SCORE).drop("__lang", "__score")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates; equal rows count once."""
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"))
    kept = classes.select(F.col("class_id").alias("__key")).distinct()
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; other texts stay as they are."""
    others = [c for c in docs.columns if c != "text"]
    found = remove_repeated_passages(
        docs.select(F.xxhash64(*others).alias("doc_id"), "text", F.struct(*others).alias("__row")))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new.get(c, F.col(f"__row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096."""
    return pack_pieces(cut_documents(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_class),
    ("repeated passage removal", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_aside(stage(spark, docs, data_dir))
    return docs
