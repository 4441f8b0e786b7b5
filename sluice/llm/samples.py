"""Bounded labelled samples for fitting models on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, per_class: int, key: str = "doc_id", text: str = "text",
                   label: str = "label", most_rows: int = 150_000) -> pa.Table:
    """About ``per_class`` random texts of every label, as ``text`` and ``label``.

    ``labels`` holds ``key`` and ``label``; rows with a null in either are
    passed over.  Rows are drawn by a hash of the key, so reruns agree.  Only
    keys are sampled first: the broadcast side and the result hold at most
    ``2 * per_class`` rows a class, however large the tables are.  With so many
    classes that they would exceed ``most_rows`` together, each gets an equal
    share of those; more than ``most_rows / 10`` classes are an error.
    """
    known = labels.select(F.col(key).alias("__key"), F.col(label).alias("label")).where("__key is not null and label is not null")
    counts = dict(known.groupBy("label").count().limit(most_rows // 10 + 1).collect())
    if len(counts) > most_rows // 10:
        raise ValueError(f"column {label!r} has more than {most_rows // 10} different labels")
    if not counts:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.string())})
    per_class = min(per_class, most_rows // len(counts))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "__key"), F.lit(1_000_000)) / 1e6
    shares = documents.sparkSession.createDataFrame([(value, min(1.0, per_class / n)) for value, n in counts.items()], known.select("label").schema.add("share", "double"))
    drawn = known.join(F.broadcast(shares), "label").where(draw < F.col("share")).select("__key", "label").limit(2 * per_class * len(counts))
    rows = documents.select(F.col(key).alias("__key"), F.col(text).alias("text")).where("text is not null")
    return (rows.join(F.broadcast(drawn), "__key").limit(2 * per_class * len(counts)).select("text", "label")
            .orderBy("text", "label").toArrow())
