"""Document quality: how well do simple text statistics predict a document's quality label?

Five features per labelled document: the shares of its characters that are ASCII letters,
ASCII capitals, ASCII digits and plain spaces, and ln(n_chars + 1). Documents are matched to
labels on ``doc_id``; the text statistics are computed after the join, so only labelled
documents are scanned by the regular expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.functions.text import ASCII_CAPITALS, ASCII_DIGITS, ASCII_LETTERS, PLAIN_SPACE, class_share, log_length
from tabclf.operators.splits import with_split_and_fold

QUALITY_FEATURES = ("f_alpha", "f_upper", "f_digit", "f_space", "f_log_len")


def document_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, f_alpha, f_upper, f_digit, f_space, f_log_len, label)``, one row per matched document."""
    docs = documents.select("doc_id", "text", "n_chars")
    labelled = docs.join(labels.select("doc_id", "quality"), "doc_id", "inner")
    text = F.col("text")
    return labelled.select(
        "doc_id",
        class_share(text, ASCII_LETTERS).alias("f_alpha"),
        class_share(text, ASCII_CAPITALS).alias("f_upper"),
        class_share(text, ASCII_DIGITS).alias("f_digit"),
        class_share(text, PLAIN_SPACE).alias("f_space"),
        log_length(F.col("n_chars")).alias("f_log_len"),
        F.col("quality").cast("int").alias("label"),
    )


def usable_rows(features: DataFrame, feature_cols=QUALITY_FEATURES) -> DataFrame:
    """Rows with every feature present and a label of 0 or 1."""
    ok = F.col("label").isin(0, 1)
    for c in feature_cols:
        ok = ok & F.col(c).isNotNull()
    return features.where(ok)


def document_split(features: DataFrame, num_folds: int = 2, seed: int = 42) -> DataFrame:
    """``(doc_id, split, fold)``: keyed 70/30 split, training rows spread over ``num_folds`` folds."""
    return with_split_and_fold(features.select("doc_id"), "doc_id", num_folds, seed=seed)
