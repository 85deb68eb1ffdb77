"""Gold entity annotations stored as text files.

Two layouts are read: ``.tsv`` files hold one ``word<TAB>tag`` line per token
with blank lines between sentences; ``.txt`` files hold one sentence per line
of ``word/TAG`` tokens separated by white space. Each piece is split at its
last separator, so tokens may themselves contain tabs or slashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_tagged_corpus(files: DataFrame) -> DataFrame:
    """``path, sentence, pos, token, tag`` for file rows ``(path, content)``.

    ``sentence`` counts sentences from 0 within a file and ``pos`` counts tokens
    from 0 across the file. Lines are numbered in-row, and running counts over
    a file's lines use a window partitioned by file, so one task holds one
    file's lines at most.
    """
    lines = files.select("path", F.posexplode(F.split("content", "\n")).alias("line_no", "line"))
    is_tsv = F.col("path").endswith(".tsv")
    lines = lines.where(is_tsv | F.col("path").endswith(".txt"))
    blank = F.col("line").rlike(r"^\s*$")
    pieces = F.when(
        blank, F.array().cast("array<string>")
    ).when(is_tsv, F.array(F.col("line"))).otherwise(F.regexp_extract_all("line", F.lit(r"(\S+)"), 1))
    per_file = Window.partitionBy("path").orderBy("line_no")
    before = per_file.rowsBetween(Window.unboundedPreceding, -1)
    prev_blank = F.lag(blank, 1, True).over(per_file)
    counted = (
        lines.withColumn("_pieces", pieces)
        .withColumn("_n", F.size("_pieces"))
        .withColumn("_starts", (~blank & (prev_blank | ~is_tsv)).cast("int"))
        .withColumn("sentence", (F.sum("_starts").over(per_file.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("int"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    tokens = counted.select(
        "path", "sentence", is_tsv.alias("_tsv"), "_offset", F.posexplode("_pieces").alias("_i", "_piece")
    )
    tsv_split = r"(?s)^(.*)\t([^\t]*)$"
    txt_split = r"(?s)^(.*)/([^/]*)$"
    piece, tsv = F.col("_piece"), F.col("_tsv")
    has_sep = F.when(tsv, piece.contains("\t")).otherwise(piece.contains("/"))

    def part(i: int):
        return F.when(tsv, F.regexp_extract(piece, tsv_split, i)).otherwise(F.regexp_extract(piece, txt_split, i))

    return tokens.select(
        "path",
        "sentence",
        (F.col("_offset") + F.col("_i")).cast("int").alias("pos"),
        F.when(has_sep, part(1)).otherwise(piece).alias("token"),
        F.when(has_sep, part(2)).alias("tag"),
    )
