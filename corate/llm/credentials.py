"""Secrets in texts, including weak candidates that only matter together.

A user name, an address or a short password alone is no leak.  Together they
are one.  Patterns find strong spans, which always count, and weak ones, each
with a part to play: identifier, secret or endpoint.  An interval join within the
document links each part with those at most ``SCOPE`` code points away, and a
weak span is reported only if the parts that complete it are among them.  Everything
is built from Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

#: How many code points may lie between the end of one part of a credential and the start of the next.
SCOPE = 300

#: Names may follow an underscore, as in DB_USER.
_START = r"(?<![A-Za-z0-9])"
_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
_USERINFO = r"""[^\x20\t\r\n"'<>/?#@:]"""
_PASSWORD = r"""[^\x20\t\r\n"'<>/?#@]"""


class Kind(NamedTuple):
    name: str
    part: str
    strong: bool
    pattern: str
    #: A cheaper test that every text with a match passes: a string it holds, or else a pattern.
    holds: str | None = None
    value_length: int = 0  # the least length of the pattern's second group


KINDS = [
    Kind("assign", "secret", True, rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNED}([A-Za-z0-9+/_.=-]+)", value_length=6),
    Kind("access", "identifier", True, r"AKIA[A-Z0-9]{16,}", holds="AKIA"),
    Kind("hex", "secret", True, r"[0-9a-f]{24,}"),
    Kind("short_secret", "secret", False, rf"(?i){_START}(pwd|pass|passphrase|pin|credentials?|private_?key){_ASSIGNED}([^\x20\t\r\n\"',;]+)"),
    Kind("identifier", "identifier", False, rf"(?i){_START}(user|user_?name|user_?id|login|account|client_?id|access_?key_?id){_ASSIGNED}([A-Za-z0-9@._-]+)"),
    Kind("endpoint", "endpoint", False, r"\b[a-z][a-z0-9+]{1,20}://[^\x20\t\r\n\"'<>]+", holds="://"),
    # scheme://user:password@host
    Kind("url_user", "identifier", False, rf"(?<=://){_USERINFO}++(?=:{_PASSWORD}++@)", holds="://"),
    Kind("url_password", "secret", False, rf"(?<=://){_USERINFO}*+:{_PASSWORD}++(?=@)", holds="://"),
]


def credential_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its ID and ``spans``, sorted by start and kind.

    A span has ``start``, ``kind_number`` (its place in ``KINDS``), ``end``
    (exclusive) and ``kind``; positions count code points.  Matches of one kind are
    leftmost and don't overlap.  A weak secret needs an identifier or endpoint in its
    scope, a weak identifier a secret, and an endpoint both a secret and an
    identifier.  A null text has no spans.  Rows are kept apart even if their IDs
    are null or repeat.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    # The tests are columns of their own, so that each is evaluated once.
    tests = {f"has_{k.name}": F.contains("text", F.lit(k.holds)) if k.holds else F.rlike("text", F.lit(k.pattern)) for k in KINDS}
    tested = texts.withColumns(tests)
    found = tested.select("row", "id", F.explode_outer(F.concat(*(_matches(i, k) for i, k in enumerate(KINDS)))).alias("match")).select("row", "id", "match.*")
    spans = _placed(found.repartition("row"))
    return _linked(spans).groupBy("row").agg(F.first("id").alias(id_column), F.array_sort(F.collect_list("span")).alias("spans")).drop("row")


def _matches(number: int, kind: Kind) -> Column:
    """The matches of one kind in order, each with the length of the text since the one before it."""
    pattern = F.lit(kind.pattern)
    pairs = F.arrays_zip(F.split("text", kind.pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"))
    value = lambda m: F.char_length(F.regexp_extract(m, kind.pattern, 2)) if kind.value_length else F.lit(0)
    lengths = F.transform(
        F.filter(pairs, lambda p: p["found"].isNotNull()),
        lambda p, i: F.struct(
            F.lit(number).alias("kind_number"), i.alias("turn"), F.char_length(p["gap"]).alias("gap"),
            F.char_length(p["found"]).alias("length"), (value(p["found"]) >= kind.value_length).alias("valid"),
        ),
    )
    return F.when(F.col(f"has_{kind.name}"), lengths).otherwise(F.array().cast("array<struct<kind_number:int,turn:int,gap:int,length:int,valid:boolean>>"))


def _placed(matches: DataFrame) -> DataFrame:
    """Matches with their start and end in the text."""
    so_far = Window.partitionBy("row", "kind_number").orderBy("turn")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))


def _linked(spans: DataFrame) -> DataFrame:
    """Spans that count, by the parts in their scope; a document without any keeps a row with a null span."""
    number = F.col("kind_number") + 1
    of_kind = lambda values: F.element_at(F.array(*map(F.lit, values)), number)
    part = of_kind([k.part for k in KINDS])
    # Of the spans that start no later, the one that ends last is the nearest; of the others, the one that starts first.
    earlier = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)

    def near(name: str) -> Column:
        own = (F.col("part") == name) & F.col("valid")
        before = F.max(F.when(own, F.col("end"))).over(earlier) >= F.col("start") - SCOPE
        after = F.min(F.when(own, F.col("start"))).over(later) <= F.col("end") + SCOPE
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    parts = spans.withColumn("part", part).withColumns({f"near_{p}": near(p) for p in ("identifier", "secret", "endpoint")})
    complete = (
        F.when(F.col("part") == "secret", F.col("near_identifier") | F.col("near_endpoint"))
        .when(F.col("part") == "identifier", F.col("near_secret"))
        .otherwise(F.col("near_secret") & F.col("near_identifier"))
    )
    counts = F.col("valid") & (of_kind([k.strong for k in KINDS]) | complete)
    span = F.struct("start", "kind_number", "end", of_kind([k.name for k in KINDS]).alias("kind"))
    return parts.select("row", "id", F.when(counts, span).alias("span"))
