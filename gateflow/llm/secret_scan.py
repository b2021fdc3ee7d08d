"""Find secrets in texts and tell live-looking ones from widely copied examples.

Patterns give candidate spans. The hashes of their values are then counted over the whole
corpus by distinct documents and owners: a value that many owners have in texts of their own
is an example from some manual, one that few have looks like a live credential. Everything is
SQL functions; only texts with a candidate take part in any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.llm.bloom import split_by_key
from gateflow.llm.working import stored, unused

#: Kind, pattern, the group that holds the secret, and its least length. The first three
#: are always reported; ``token`` only where its value looks live.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("token", r"\b(?=[A-Za-z_-]{0,99}[0-9])(?=[a-z0-9_-]{0,99}[A-Z])(?=[A-Z0-9_-]{0,99}[a-z])"
              r"[A-Za-z0-9_-]{24,}", 0, 24),
)
ALWAYS = ("assign", "access", "hex")
#: A value that more owners than this have counts as an example. Two or three may share a
#: live credential.
LIVE_OWNERS = 3

_SPAN = "struct<start:int,kind:int,end:int,value:bigint>"


def spans(text: Column, kind: int) -> Column:
    """Spans of one kind in order; places count code points, ends are exclusive."""
    _, pattern, group, least = KINDS[kind]
    expression = F.lit(pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, expression, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, expression, F.lit(group)).alias("secret"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.xxhash64(part["secret"]).alias("value"))
        return F.struct(end.alias("at"), F.when(
            F.length(part["secret"]) >= least, F.array_append(done["found"], span)
        ).otherwise(done["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, empty, step)["found"]).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source") -> DataFrame:
    """Per row: id and ``secrets``, an array in the order of start and then kind.

    Each has ``kind``, ``start``, ``end`` (code points, end exclusive), ``documents`` and
    ``owners`` (how many have its value) and ``live`` (no more than ``LIVE_OWNERS`` have
    it). Equal texts count for one owner only, as a copied text says nothing new about its
    values. Null and empty texts have none. A null owner counts as one owner. Repeated rows
    are reported row by row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    candidates = F.flatten(F.array(*(spans(text, kind) for kind in range(len(KINDS)))))
    scanned = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                    F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                    F.xxhash64(text).alias("content"), candidates.alias("spans")),
        "secret-candidates")
    found = scanned.where(F.size("spans") > 0).select("row", "id", "owner", "content",
                                                      F.inline("spans"))
    documents = found.select("value", "owner", "id").distinct().groupBy("value").agg(
        F.count("*").alias("documents"))
    owners = (
        found.groupBy("value", "content").agg(F.min(F.xxhash64("owner")).alias("owner"))
        .select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners")))
    usage = stored(documents.join(owners, "value"), "secret-usage")
    names = F.array(*(F.lit(name) for name, *_ in KINDS))
    live = F.col("owners") <= LIVE_OWNERS
    judged = (
        found.join(usage, "value")
        .where((F.col("kind") < len(ALWAYS)) | live)
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            "start", "kind", "end", "documents", "owners", live.alias("live")))).alias("spans"))
        .select("row", F.transform("spans", lambda s: F.struct(
            names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["documents"].alias("documents"), s["owners"].alias("owners"),
            s["live"].alias("live"))).alias("secrets"))
    )
    none = F.array().cast(judged.schema["secrets"].dataType)
    return scanned.select("row", "id").join(judged, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets"))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every live secret replaced by ``mark``; overlapping ones make one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(
            span["end"].alias("at"),
            F.concat(done["text"], F.when(span["start"] >= done["at"], F.concat(kept, F.lit(mark)))
                     .otherwise("")).alias("text")))

    done = F.aggregate(F.filter(secrets, lambda s: s["live"]), start, step)
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   owner_col: str = "source") -> DataFrame:
    """The documents with their own columns and every live-looking secret replaced.

    Widely copied examples stay. Only rows with a live secret are shuffled.
    """
    key, held = unused(docs, "_key"), unused(docs, "_secrets")
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col).cast("string"), text_col))
    live = stored(
        find_secrets(keyed, key, text_col, owner_col)
        .where(F.exists("secrets", lambda s: s["live"]))
        .select(key, F.col("secrets").alias(held)).dropDuplicates([key]),
        "live-secrets")
    suspects, others = split_by_key(keyed, live.select(key), key)
    changed = suspects.join(live, key, "left").withColumn(text_col, F.when(
        F.col(held).isNotNull(), redact(F.col(text_col), F.col(held))
    ).otherwise(F.col(text_col)))
    return others.select(*docs.columns).unionByName(changed.select(*docs.columns))
