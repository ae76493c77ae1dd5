"""Find credentials in documents, linking the parts of multipart ones.

Three kinds are reported wherever they stand: a value assigned to a name such as
`password` (`assign`), an access key (`access`) and a long hexadecimal string
(`hex`). Weaker candidates are reported only as part of a whole credential:

- `identifier`: a value assigned to a name such as `client_id`,
- `opaque`: a long mixed string that could be a secret key,
- `endpoint`: a web address.

An identifier counts if a secret is in its scope (they overlap, or at most SCOPE
characters lie between them), an opaque string if an identifier is, an endpoint if
both are. Scopes are joined as intervals in one sorted pass over the few candidates
of a document, so no pairs arise.
Each kind is sought on its own, so the parts that an address holds are found as well.
The value of an identifier is not a secret that completes it, however long it is. In
the host and path of an address, a slash ends an opaque string; elsewhere it is part of it.

Positions count characters (code points), the end is exclusive. A null or empty text
has no spans. Repeated rows each get the same result. Only Spark's own functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCOPE = 200

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]+"
_HEX = r"[0-9a-f]{24,}"  # the same spans as runs of any length of which the short ones are dropped
_IDENTIFIER = r"""(?i:client|account|tenant|user|key)_?(?i:id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9-]{6,}"""
_MIXED = r"(?<![A-Za-z0-9{0}])(?=[A-Z0-9{0}]*[a-z])(?=[a-z0-9{0}]*[A-Z])(?=[A-Za-z{0}]*[0-9])[A-Za-z0-9{0}]{{32,}}={{0,2}}"
_OPAQUE = _MIXED.format("+/")
_SEGMENT = _MIXED.format("+")
_ENDPOINT = r"""(https?://(?=[^\s"'<>])[^\s"'<>?#;=&,]*)[^\s"'<>]*"""  # the group is scheme, host and path

# Kind and pattern of each search.
_SEARCHES = {
    "assign": ("assign", _ASSIGN),
    "access": ("access", _ACCESS),
    "hex": ("hex", _HEX),
    "identifier": ("identifier", _IDENTIFIER),
    "opaque": ("opaque", _OPAQUE),
    "segment": ("opaque", _SEGMENT),
    "endpoint": ("endpoint", _ENDPOINT),
}
_GROUPED = ("assign", "endpoint")  # searches whose pattern has a group

_SHORTEST = {"assign": 6, "access": 20}  # characters of the value; shorter matches are dropped

BASE_KINDS = ("assign", "access", "hex")
_ORDER = (*BASE_KINDS, "identifier", "opaque", "endpoint")
_ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "identifier": "identifier"}


def _pieces(pattern: str) -> Column:
    """For each match in turn: the text from the end of the match before, with the match at its end.

    \\G ties each search to the last match, so a text is read once.
    """
    return F.regexp_extract_all("text", F.lit(rf"\G(?s:.*?)(?:{pattern})"), F.lit(0))


def _measured(pieces: Column, pattern: str, grouped: bool) -> Column:
    """Length of each piece, of the match at its end, and of the match's group (all of it, if it has none)."""

    def one(piece: Column) -> Column:
        match = F.regexp_extract(piece, f"(?:{pattern})$", 0)
        value = F.regexp_extract(piece, f"(?:{pattern})$", 1) if grouped else match
        return F.struct(F.length(piece).alias("step"), F.length(match).alias("size"), F.length(value).alias("told"))

    return F.transform(pieces, one)


def find_parts(docs: DataFrame) -> DataFrame:
    """All spans that could be part of a credential: doc_id, text_hash, kind, start, end; repeated rows once."""
    found = F.array(
        *[
            F.struct(F.lit(search).alias("search"), F.lit(kind).alias("kind"), _measured(_pieces(pattern), pattern, search in _GROUPED).alias("matches"))
            for search, (kind, pattern) in _SEARCHES.items()
        ]
    )
    key = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(found).alias("found"))
    rows = rows.select(*key, "found.search", "found.kind", F.posexplode("found.matches").alias("turn", "match"))
    rows = rows.repartition(*key).dropDuplicates([*key, "search", "turn"])
    so_far = Window.partitionBy(*key, "search").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("match.step").over(so_far)
    parts = rows.select(*key, "search", "kind", "match.told", (end - F.col("match.size")).alias("start"), end.alias("end"))
    for kind, least in _SHORTEST.items():
        parts = parts.where((F.col("kind") != kind) | (F.col("told") >= least))
    path_end = F.max(F.when(F.col("kind") == "endpoint", F.col("start") + F.col("told"))).over(Window.partitionBy(*key).orderBy("start"))
    parts = parts.withColumn("in_path", F.coalesce(F.col("start") < path_end, F.lit(False)))
    parts = parts.where((F.col("kind") != "opaque") | ((F.col("search") == "segment") == F.col("in_path")))
    return parts.drop("search", "told", "in_path")


def link_parts(parts: DataFrame) -> DataFrame:
    """Drop the weak parts that have no complement within their scope."""
    identified = F.max(F.when(F.col("kind") == "identifier", F.col("end"))).over(Window.partitionBy("doc_id", "text_hash").orderBy("start"))
    is_value = F.col("kind").isin("hex", "opaque") & F.coalesce(F.col("start") < identified, F.lit(False))
    parts = parts.withColumn("is_value", is_value).where((F.col("kind") != "opaque") | ~F.col("is_value"))
    role = F.coalesce(*[F.when((F.col("kind") == kind) & ~F.col("is_value"), role) for kind, role in _ROLES.items()])
    ordered = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end", "kind")
    backwards = Window.partitionBy("doc_id", "text_hash").orderBy(F.desc("start"), F.desc("end"), F.desc("kind"))

    def near(wanted: str) -> Column:
        before = F.max(F.when(role == wanted, F.col("end"))).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        after = F.min(F.when(role == wanted, F.col("start"))).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
        return F.coalesce(F.col("start") - before <= SCOPE, F.lit(False)) | F.coalesce(after - F.col("end") <= SCOPE, F.lit(False))

    found = parts.withColumns({"by_secret": near("secret"), "by_identifier": near("identifier")})
    kind = F.col("kind")
    whole = (
        kind.isin(*BASE_KINDS)
        | ((kind == "identifier") & F.col("by_secret"))
        | ((kind == "opaque") & F.col("by_identifier"))
        | ((kind == "endpoint") & F.col("by_secret") & F.col("by_identifier"))
    )
    return found.where(whole).drop("by_secret", "by_identifier", "is_value")


def find_secrets(docs: DataFrame) -> DataFrame:
    """The credentials of each document as a sorted array `found`; empty if it has none.

    Each has start, rank (of its kind), kind, end, and `until`: where the spans before it end.
    """
    rank = F.array_position(F.array(*[F.lit(k) for k in _ORDER]), F.col("kind"))
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "rank", "end").rowsBetween(Window.unboundedPreceding, -1)
    each = link_parts(find_parts(docs)).withColumn("rank", rank).withColumn("until", F.coalesce(F.max("end").over(before), F.lit(0)))
    spans = each.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end", "until"))).alias("found"))
    spans = spans.withColumnsRenamed({"doc_id": "of_doc", "text_hash": "of_text"})
    rows = docs.withColumn("text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    none = F.array().cast("array<struct<start:bigint,rank:bigint,kind:string,end:bigint,until:bigint>>")
    return rows.join(spans, same, "left").withColumn("found", F.coalesce("found", none)).drop("of_doc", "of_text", "text_hash")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents, with each stretch of text that credentials cover replaced by the mask."""
    own = {name: f"doc_{k}" for k, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    found = find_secrets(docs.withColumnsRenamed(own))

    def part(span: Column) -> Column:
        """What stands between the spans before and this one, and the mask if a new stretch begins."""
        open_text = F.substring("text", span["until"].cast("int") + 1, F.greatest(span["start"] - span["until"], F.lit(0)).cast("int"))
        return F.when((span["start"] > span["until"]) | (span["until"] == 0), F.concat(open_text, F.lit(mask))).otherwise("")

    last = F.array_max(F.transform("found", lambda s: s["end"])).cast("int")
    rest = F.substring("text", last + 1, F.length("text"))
    masked = F.when(F.size("found") > 0, F.concat(F.array_join(F.transform("found", part), ""), rest)).otherwise(F.col("text"))
    return found.withColumn("text", masked).drop("found").withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in all documents under `base`: counts and a digest of the plain kinds, and all spans."""
    found = find_secrets(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: s["rank"] <= len(BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
