"""An entity tagger learned from annotated sentences.

Each token is described by its own form and its neighbours': the word, how it is
spelled, its first and last letters, and the words around it. A multinomial logistic
regression over hashed descriptions gives its tag. Spelling and neighbours also tell
names that no training text holds.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
OUTSIDE = "O"


def _spelling(word: Column) -> Column:
    """Capitals as A, small letters as a, digits as 9; repeated ones once."""
    for letters, sign in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "9")):
        word = F.regexp_replace(word, letters, sign)
    return word


def _described(tokens: Column) -> Column:
    """For each token of a sentence its description, an array of strings."""
    def near(at: Column, distance: int) -> Column:
        return F.when(at + distance >= 0, F.coalesce(F.get(tokens, at + distance), F.lit("<end>"))).otherwise("<start>")

    def one(token: Column, at: Column) -> Column:
        before, after = near(at, -1), near(at, 1)
        named = {
            "word": token, "spelling": _spelling(token),
            **{f"last {n}": F.right(token, F.lit(n)) for n in (1, 2, 3, 4)}, **{f"first {n}": F.left(token, F.lit(n)) for n in (2, 3)},
            "before": before, "after": after, "second before": near(at, -2), "second after": near(at, 2),
            "spellings": F.concat_ws(" ", _spelling(before), _spelling(token), _spelling(after)),
            "end before": F.concat_ws(" ", _spelling(before), F.right(before, F.lit(3))),
            "end after": F.concat_ws(" ", _spelling(after), F.right(after, F.lit(3))),
        }
        return F.array(*(F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit(""))) for name, value in named.items()))

    return F.transform(tokens, one)


def train_tagger(sentences: DataFrame) -> PipelineModel:
    """Learn from ``tokens`` and their tags in ``gold``, two arrays of equal length."""
    rows = sentences.select(F.explode(F.arrays_zip(_described(F.col("tokens")).alias("described"), F.col("gold").alias("tag"))).alias("row")).select("row.*")
    tags = StringIndexer(inputCol="tag", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    hashed = HashingTF(inputCol="described", outputCol="features", numFeatures=NUM_FEATURES, binary=True)
    chosen = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, standardization=False).fit(hashed.transform(tags.transform(rows)))
    return PipelineModel([hashed, chosen, IndexToString(inputCol="prediction", outputCol="tag", labels=tags.labels)])


def tag_sentences(model: PipelineModel, sentences: DataFrame, key: list[str]) -> DataFrame:
    """``sentences`` with ``tags``, an array of one tag for each of their ``tokens``.

    ``key`` names the columns that tell sentences apart. A sentence without tokens has
    no tags.
    """
    rows = sentences.select(*key, F.posexplode(_described(F.col("tokens"))).alias("at", "described"))
    tagged = model.transform(rows).groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("at", "tag")))["tag"].alias("tags"))
    return sentences.join(tagged, key, "left").withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))
