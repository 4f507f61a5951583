"""Secret scanning with ownership frequency over the whole corpus.

Patterns find candidate credentials in every text. What a pattern can't tell, whether a string is
a live credential or an example that tutorials copy from each other, shows in the corpus: an
example appears in many repositories and under many owners, a credential in one. Candidates are compared by hash, so
no secret is written to an intermediate table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdeck.llm.storage import keep

# The first capturing group is the secret value.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
# Long runs that mix digits, capitals and small letters, as generated keys do.
MIXED = (r"(?<![A-Za-z0-9+/_-])((?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*[0-9])"
         r"(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]+)")
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "mixed": MIXED}
SHORTEST_VALUE = {"assign": 6}
BASE_KINDS = ("assign", "access", "hex")
EXAMPLE_OWNERS = 3        # a value under this many owners is a copied example
EXAMPLE_REPOSITORIES = 5  # so is one in this many repositories, even of one owner

SPAN = "struct<start:int,order:int,end:int,kind:string,value:string>"


def pattern_spans(text: Column, kind: str) -> Column:
    """All leftmost non-overlapping matches of a pattern, in code points, with a value hash.

    Each extracted piece runs from the end of the match before it to the end of the match, so
    positions are running sums of the pieces' lengths.
    """
    pattern, none = PATTERNS[kind], F.from_json(F.lit("[]"), f"array<{SPAN}>")
    order = list(PATTERNS).index(kind)
    reach = F.lit(rf"\G(?s:.*?)({pattern})")

    def add(done: Column, piece: Column) -> Column:
        end = done["end"] + F.length(piece["whole"])
        value = F.regexp_extract(piece["match"], pattern, 1)
        span = F.struct((end - F.length(piece["match"])).alias("start"), F.lit(order).alias("order"),
                        end.alias("end"), F.lit(kind).alias("kind"),
                        F.when(F.length(value) >= SHORTEST_VALUE.get(kind, 1), F.sha2(value, 256)).alias("value"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span.cast(SPAN))).alias("spans"))

    pieces = F.arrays_zip(F.regexp_extract_all(text, reach, 0).alias("whole"),
                          F.regexp_extract_all(text, reach, 1).alias("match"))
    named = F.transform(pieces, lambda p: F.struct(p["whole"].alias("whole"), p["match"].alias("match")))
    spans = F.aggregate(named, F.struct(F.lit(0).alias("end"), none.alias("spans")), add)["spans"]
    found = F.filter(spans, lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(none)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, owner: str = "source", doc_id: str = "doc_id",
                 text: str = "text", example_owners: int = EXAMPLE_OWNERS, repository: str | None = None,
                 example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """doc_id, and each document's ``spans`` with how many documents, owners and repositories share the value.

    A span is ``live`` when fewer than ``example_owners`` owners and fewer than
    ``example_repositories`` repositories have its value. Where the table has no column of
    repositories, each owner stands for one. Spans of mixed runs count as secrets only if live;
    those of the other patterns stay either way. NULL texts have no spans, a NULL owner or repository
    is one of its own, and repeated rows each get a result. An empty table gives an empty result.

    Values are counted with partial sums before each shuffle, so a value copied into a third of
    all documents is counted by many tasks. Joining the counts back relies on Spark to split it.
    """
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    found = docs.select(
        F.col(doc_id).alias("doc_id"), name(owner).alias("owner"), name(repository or owner).alias("repository"),
        F.concat(*[pattern_spans(F.coalesce(F.col(text), F.lit("")), k) for k in PATTERNS]).alias("spans"))
    found = keep(found.withColumn("row", F.monotonically_increasing_id()), "secret_spans")
    with_any = found.where(F.size("spans") > 0)
    values = with_any.select("owner", "repository", F.explode(F.array_distinct("spans.value")).alias("value"))
    shared = keep(values.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("n")).groupBy("value").agg(
        F.sum("n").alias("documents"), F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")),
        "secret_owners")
    judged = with_any.select("row", F.explode("spans").alias("span")) \
        .withColumn("value", F.col("span.value")).join(shared, "value") \
        .withColumn("live", (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)) \
        .where(F.col("live") | F.col("span.kind").isin(*BASE_KINDS)) \
        .groupBy("row").agg(F.collect_list(F.struct(
            "span.start", "span.order", "span.end", "span.kind", "documents", "owners", "repositories", "live")).alias("judged"))
    return found.select("row", "doc_id").join(judged, "row", "left") \
        .select("doc_id", F.coalesce("judged", F.array()).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and positions per pattern, and how many look live."""
    scanned = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    spans = F.col("spans")
    of_kind = lambda kind: lambda s: s["kind"] == kind
    count = lambda test: F.size(F.filter(spans, test)).cast("long")
    return scanned.select(
        "doc_id", *[count(of_kind(k)).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        span_list(spans).alias("spans"), count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"))
