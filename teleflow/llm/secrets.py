"""Secret scanning with linked multipart credentials.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Name, pattern, group whose length counts, least length. These always count.
STRONG_KINDS = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]

#: Parts of credentials that count only near a complementary part.
WEAK_KINDS = [
    ("user", r"""(?i)(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]+""", 0, 1),
    ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40),
    ("endpoint", r"""(?i)(?:https?|ftps?|s3|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 1),
]

KINDS = STRONG_KINDS + WEAK_KINDS
SECRET_KINDS = ["assign", "hex", "key"]

#: Parts whose starts are at most this many characters apart belong to one credential.
SCOPE = 300

#: Stands in for a secret in a cleaned text.
MASK = "[secret]"


def matches(texts: DataFrame, place: int) -> DataFrame:
    """Spans of one kind (``key, kind, start, end``), in code points, end exclusive.

    The text between matches and the matches themselves alternate, so running
    sums of their lengths give the positions.
    """
    _, pattern, group, least = KINDS[place]
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), found.alias("match"), value.alias("value"))
    in_text = Window.partitionBy("key").orderBy("pos")
    return (texts.where(F.col("text").rlike(pattern)).select("key", F.posexplode(pieces).alias("pos", "piece"))
            .select("key", "pos", F.length("piece.gap").alias("gap"), F.length("piece.match").alias("size"),
                    F.length("piece.value").alias("value"))
            .withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(in_text))
            .where(F.col("value") >= least)
            .select("key", F.lit(place).alias("kind"), (F.col("end") - F.col("size")).alias("start"), "end"))


def linked(parts: DataFrame) -> DataFrame:
    """The weak parts that stand within ``SCOPE`` of a complementary part.

    A secret complements identifiers and endpoints, and they complement it.
    Parts are put in stretches of ``SCOPE`` characters. One row per stretch and
    side holds its first and last start, which is all that a part in the same
    or a neighbouring stretch needs, so no pairs of parts are formed.
    """
    secret = F.col("kind").isin([i for i, kind in enumerate(KINDS) if kind[0] in SECRET_KINDS])
    placed = parts.withColumn("secret", secret).withColumn("stretch", F.floor(F.col("start") / SCOPE))
    held = (placed.groupBy("key", "stretch", (~F.col("secret")).alias("secret"))
            .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    asking = (placed.where(F.col("kind") >= len(STRONG_KINDS))
              .withColumn("stretch", F.explode(F.array(*[F.col("stretch") + step for step in (-1, 0, 1)]))))
    near = (F.col("first") <= F.col("start") + SCOPE) & (F.col("last") >= F.col("start") - SCOPE)
    return asking.join(held, ["key", "stretch", "secret"]).where(near).select("key", "kind", "start", "end").distinct()


def secret_spans(texts: DataFrame) -> DataFrame:
    """Per ``key`` with secrets: the strong spans (``base``) and all spans, in order of start and kind."""
    parts = reduce(DataFrame.union, [matches(texts, place) for place in range(len(KINDS))])
    strong = F.col("kind") < len(STRONG_KINDS)
    span = F.struct("start", "kind", "end")
    return (parts.where(strong).union(linked(parts)).groupBy("key")
            .agg(*[F.count_if(F.col("kind") == i).alias(f"n_{kind[0]}") for i, kind in enumerate(STRONG_KINDS)],
                 F.array_sort(F.collect_list(F.when(strong, span))).alias("base"), F.array_sort(F.collect_list(span)).alias("all")))


def joined(spans: Column) -> Column:
    names = F.array(*[F.lit(kind[0]) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets per document: counts of the strong kinds, a digest of their spans, and all spans.

    Spans read ``kind:start:end``, by start and then kind. Keys must be
    distinct and not null. A null or empty text has no spans; other columns
    are ignored.
    """
    texts = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    counts = [F.coalesce(f"n_{kind[0]}", F.lit(0)).alias(f"n_{kind[0]}") for kind in STRONG_KINDS]
    return texts.select("key").join(secret_spans(texts), "key", "left").select(
        F.col("key").alias(key), *counts, F.sha2(F.coalesce(joined(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(joined(F.col("all")), F.lit("")).alias("spans"))


def mask_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", mask: str = MASK) -> DataFrame:
    """``documents`` with every secret in the text replaced by ``mask``.

    Spans that overlap are replaced together. Texts without secrets, null and
    empty ones included, and all other columns stay as they are. Keys may be
    null or repeated: spans belong to a key and a text.
    """
    def identity(side: str) -> Column:
        return F.struct(F.col(f"{side}{key}").alias("key"), F.xxhash64(F.coalesce(f"{side}{text}", F.lit(""))).alias("text"))

    suspicious = reduce(Column.__or__, [F.col("text").rlike(kind[1]) for kind in KINDS])
    texts = (documents.select(identity("").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
             .where(suspicious).dropDuplicates(["key"]))
    old, spans = F.col(f"d.{text}"), F.col("s.all")
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("end"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(old, done["end"] + 1, span["start"] - done["end"])
        new = span["start"] >= done["end"]
        return F.struct(F.when(new, F.concat(done["parts"], F.array(gap, F.lit(mask)))).otherwise(done["parts"]).alias("parts"),
                        F.greatest(done["end"], span["end"]).alias("end"))

    whole = F.transform(spans, lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end")))
    masked = F.aggregate(whole, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(old, done["end"] + 1, F.length(old))))
    columns = [(F.when(spans.isNull(), old).otherwise(masked) if name == text else F.col(f"d.{name}")).alias(name)
               for name in documents.columns]
    return documents.alias("d").join(secret_spans(texts).alias("s"), identity("d.") == F.col("s.key"), "left").select(*columns)
