"""Prepare a training corpus: drop toxic and repeated documents and benchmark text, then encode the rest.

Each stage reads what the one before it kept.  All stages but the last return
the columns of ``documents`` with their values, also where an operator has a column of that
name.  Ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.batches import read_documents, stored, tokenizer_file
from sylva.llm.exact_dedup import exact_copies
from sylva.llm.pieces import encode_documents
from sylva.llm.simhash import near_copies
from sylva.llm.suffix_match import find_benchmark_text, is_contaminated, without_benchmark_text
from sylva.llm.toxicity import learn_grammar, score_toxicity


def _set_aside(docs: DataFrame) -> DataFrame:
    """Number the columns that no stage works on, so that none has the name of an operator's column."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in ("doc_id", "text") else f"_column_{i}")
                         for i, c in enumerate(docs.columns)])


def _put_back(kept: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns under their own names."""
    return kept.select(*[F.col(c if c in ("doc_id", "text") else f"_column_{i}").alias(c)
                         for i, c in enumerate(columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents with a toxicity below one half."""
    grammar = learn_grammar(docs, read_documents(spark, source_dir, "labels"))
    return _put_back(score_toxicity(_set_aside(docs), grammar).where("toxicity < 0.5"), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of texts that are equal but for the case of A-Z, keep the one with the smallest id."""
    rows = _set_aside(docs)
    return _put_back(exact_copies(rows, carry=rows.columns).where("kept"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents linked by close fingerprints, keep exactly one: one with the smallest id.

    A document without an id is kept only where its group has no id at all.
    """
    # Ids may repeat or be missing, so rows are numbered, and stored so that the numbers stay.
    rows = stored(_set_aside(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = near_copies(rows.select(key.alias("_key"), "text"), id_column="_key")
    dropped = groups.where("component_id._row <> _key._row").select("_key._row")
    return _put_back(rows.join(dropped, "_row", "left_anti"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which at least one word in twenty repeats a benchmark item; cut such words from the others.

    A column ``n_chars`` follows the text.
    """
    found = find_benchmark_text(_set_aside(docs), read_documents(spark, source_dir, "benchmark")).where(~is_contaminated())
    if "n_chars" in docs.columns:
        n_chars = f"_column_{docs.columns.index('n_chars')}"
        length = F.length(without_benchmark_text()).cast(docs.schema["n_chars"].dataType)
        found = found.withColumn(n_chars, F.when(F.col("n_hit") > 0, length).otherwise(F.col(n_chars)))
    return _put_back(found.withColumn("text", without_benchmark_text()), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's pieces and the source bytes behind them."""
    return encode_documents(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each stage keeps is written before the next begins."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
