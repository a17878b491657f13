"""Scan documents for secrets through a ledger of blobs, in DataFrame operations only.

Every version of a text is addressed by the hash of its content.  The ledger
remembers which blob was scanned with which version of which rule, and what was
found.  A scan reads only texts of unseen pairs, once per content however many
documents hold it, and joins the findings back to all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.landed import table_path


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: The base rules: assignments to telling names, access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)

#: What parts the lines of a key: white space, quote signs of mails and line breaks written as escapes.
BREAK = r"(?:[\s>]|\\[rn])++"

#: A private key through its END line; where that is missing, through its headers and lines of base64, of which the last can be short.
PRIVATE_KEY = (
    r"-----BEGIN ((?:[A-Z]+ )*)PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END \1PRIVATE KEY-----"
    rf"|(?:{BREAK}[A-Z][A-Za-z]*-[A-Za-z]+: [^\r\n\\]*+)*+"
    rf"(?:(?:{BREAK}[A-Za-z0-9+/]{{20,}}+={{0,2}})++"
    rf"(?:{BREAK}[A-Za-z0-9+/]{{1,19}}+(?:={{1,2}}|(?=[\x20\t\r]*+(?:[\n\\\"']|\z))))?)?)"
)

#: Formats that are secrets by their form alone.
MORE_RULES = (
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}", 40),
    Rule("pem", PRIVATE_KEY, 1, version=2),
)

RULES = BASE_RULES + MORE_RULES

FINDINGS = "blob string, rule string, kind string, start int, end int"
SCANNED = "blob string, rules array<string>"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the ledger, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _matches(rule: Rule) -> Column:
    """Sizes of the text before each match, of the match and of its judged group; the last entry is the text's rest."""

    def sizes(parts: Column) -> Column:
        return F.transform(parts, F.length)

    text, pattern = F.col("text"), F.lit(rule.pattern)
    return F.struct(
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.name).alias("rule"),
        F.lit(rule.least).alias("least"),
        F.arrays_zip(
            sizes(F.split(text, rule.pattern, -1)).alias("gap"),
            sizes(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
            sizes(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("judged"),
        ).alias("parts"),
    )


def find(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, rule, kind, start, end)`` for texts ``(blob, text, due)``; ``due`` names the rules to apply.

    Offsets count code points; matches of a rule don't overlap and are taken from the left.
    Rows may repeat.
    """
    hits = F.array(*[F.when(F.array_contains("due", r.name) & F.col("text").rlike(r.pattern), _matches(r)) for r in rules])
    so_far = Window.partitionBy("blob", "rule", "copy").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (
        texts.select("blob", F.monotonically_increasing_id().alias("copy"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("hit"))
        .select("blob", "copy", "hit.kind", "hit.rule", "hit.least", F.posexplode("hit.parts").alias("pos", "part"))
        .withColumn("end", F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0))).over(so_far).cast("int"))
        .filter(F.col("part.judged") >= F.col("least"))
        .select("blob", "rule", "kind", (F.col("end") - F.col("part.size")).alias("start"), "end")
    )


def _place() -> list[Column]:
    """The id and the content's hash: rows with equal ones hold the same text, also where an id is null or repeated."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("place"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob")]


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``docs`` and return ``(doc_id, blob, spans)`` for every document.

    ``spans`` is an array of ``(start, order, kind, end)`` in that order, null without
    findings.  A null text counts as empty; a repeated row has a row for each time it
    stands there.  Findings are stored before the pairs
    are marked as scanned, so a scan that broke off is made good by the next.
    """
    spark = docs.sparkSession
    versions = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_place())
    seen = _read(spark, f"{ledger}/scanned", SCANNED).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("rules"))
    due = F.array_except(F.array(*[F.lit(r.name) for r in rules]), F.coalesce("rules", F.array().cast("array<string>")))
    unseen = versions.groupBy("blob").agg(F.min("place").alias("place")).join(seen, "blob", "left").select("place", "blob", due.alias("due"))
    unseen = unseen.filter(F.size("due") > 0).checkpoint()
    find(docs.select(*_place(), "text").join(unseen, ["place", "blob"]), rules).write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", F.col("due").alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")

    order = F.element_at(F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))]), F.col("rule"))
    found = _read(spark, f"{ledger}/findings", FINDINGS).filter(F.col("rule").isin([r.name for r in rules])).distinct()
    spans = found.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans"))
    return versions.join(spans, "blob", "left").select("doc_id", "blob", "spans")


def _joined(spans: Column) -> Column:
    return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))


def span_digests(docs: DataFrame, ledger: str) -> DataFrame:
    """One row per document: how many secrets of each base kind, a digest of their places, and all places."""
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>"))

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    base = of(*[r.kind for r in BASE_RULES])
    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return scan(docs, ledger).select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans"))


def without_secrets(docs: DataFrame, ledger: str, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mark`` and ``n_chars`` set anew; other columns and repeated rows stay."""
    found = scan(docs, ledger).filter(F.col("spans").isNotNull()).select(F.coalesce("doc_id", F.lit(-1)).alias("place"), "blob", "spans")
    spans = found.dropDuplicates(["place", "blob"]).select("place", "blob", F.explode("spans").alias("span"))
    before = Window.partitionBy("place", "blob").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    done = F.coalesce(F.max("span.end").over(before), F.lit(0))
    spans = spans.select("place", "blob", F.struct("span.start", "span.end", done.alias("done")).alias("cut"))
    cuts = spans.groupBy("place", "blob").agg(F.array_sort(F.collect_list("cut")).alias("cuts"), F.max("cut.end").alias("last"))
    text = F.col("old.text")

    def part(cut: Column) -> Column:
        """The text since the cuts before this one, and the mark; a cut that overlaps one before it adds nothing."""
        kept = F.concat(F.substring(text, cut["done"] + 1, cut["start"] - cut["done"]), F.lit(mark))
        return F.when(cut["start"] >= cut["done"], kept).otherwise("")

    masked = F.concat(F.array_join(F.transform("cuts", part), ""), F.substring(text, F.col("last") + 1, F.length(text)))
    rows = docs.select(*_place(), F.struct("*").alias("old")).join(cuts, ["place", "blob"], "left").select("old", masked.alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked")}

    def column(name: str) -> Column:
        old = F.col("old")[name]
        return (F.coalesce(changed[name].cast(docs.schema[name].dataType), old) if name in changed else old).alias(name)

    return rows.select(*map(column, docs.columns))


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in all documents; without a ledger to go on with, a new one is made."""
    return span_digests(spark.read.parquet(table_path(data_dir, "documents")), ledger or work_dir(spark, "secret-ledger"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str, ledger: str | None = None) -> DataFrame:
    """The documents with their secrets masked."""
    return without_secrets(docs, ledger or work_dir(spark, "secret-ledger"))
