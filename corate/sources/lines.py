"""Raw comma-separated rating files.

A rating file holds lines ``user_id,business_id,stars`` with no quoting.
Lines are classified into four classes:

* ``blank``  - empty or only ASCII white space; skipped.
* ``header`` - the first field is exactly ``user_id`` (case matters), wherever
  the line occurs; skipped.
* ``bad``    - fewer than three fields (``too_few_fields``), or a third field
  that, stripped of ASCII white space, is not a finite decimal number
  (``bad_rating``); quarantined with the reason.
* ``good``   - user_id and business_id are the first two fields unchanged;
  rating is the number; fields after the third are ignored.

Lines are split with Spark's ``split`` on every comma, so quote characters
are data and the whole classification runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from corate.functions.columns import is_blank, parse_finite_number, strip_ascii_space
from corate.operators.indexing import number_within_groups

# The three declared fields of a rating line.
RATING_LINE_FIELDS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", StringType()),
    ]
)

HEADER_FIRST_FIELD = "user_id"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_class``, ``reason``, ``user_id``, ``business_id`` and ``rating`` to raw lines."""
    parts = F.split(F.col("line"), ",", -1)
    n_fields = F.size(parts)
    fields = {field.name: F.get(parts, i).cast(field.dataType) for i, field in enumerate(RATING_LINE_FIELDS)}
    rating = parse_finite_number(strip_ascii_space(fields["stars"]))
    blank = is_blank(F.col("line"))
    header = fields["user_id"] == HEADER_FIRST_FIELD
    line_class = (
        F.when(blank, "blank")
        .when(header, "header")
        .when(n_fields < len(fields), "bad")
        .when(rating.isNull(), "bad")
        .otherwise("good")
    )
    reason = F.when(line_class != "bad", None).when(n_fields < len(fields), "too_few_fields").otherwise("bad_rating")
    good = line_class == "good"
    return lines.select(
        "*",
        line_class.alias("line_class"),
        reason.alias("reason"),
        F.when(good, fields["user_id"]).alias("user_id"),
        F.when(good, fields["business_id"]).alias("business_id"),
        F.when(good, rating).alias("rating"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Good lines as typed ratings: file_path, line_no, user_id, business_id, rating."""
    return classify_lines(lines).where(F.col("line_class") == "good").select(
        "file_path", "line_no", "user_id", "business_id", "rating"
    )


def bad_rating_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: file_path, line_no, the line as stored and the reason."""
    return classify_lines(lines).where(F.col("line_class") == "bad").select("file_path", "line_no", "line", "reason")


def file_kind(path: F.Column) -> F.Column:
    """'train' for paths containing /train/, else 'test' for /test/, else 'other'."""
    return F.when(path.contains("/train/"), "train").when(path.contains("/test/"), "test").otherwise("other")


def rating_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: line counts per class, distinct good pairs and the longest line in code points."""
    c = classify_lines(lines)

    def n(cls: str) -> F.Column:
        return F.sum(F.when(F.col("line_class") == cls, 1).otherwise(0)).cast("bigint").alias(cls)

    counts = c.groupBy("file_path").agg(
        F.count("*").alias("lines"),
        n("blank"),
        n("header"),
        n("good"),
        n("bad"),
        F.max(F.char_length("line")).cast("bigint").alias("max_line_chars"),
    )
    pairs = (
        c.where(F.col("line_class") == "good")
        .select("file_path", "user_id", "business_id")
        .distinct()
        .groupBy("file_path")
        .agg(F.count("*").alias("distinct_pairs"))
    )
    return counts.join(pairs, "file_path", "left").select(
        "file_path", "lines", "blank", "header", "good", "bad",
        F.coalesce("distinct_pairs", F.lit(0)).cast("bigint").alias("distinct_pairs"), "max_line_chars",
    )


def good_lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    return parse_rating_lines(lines).where(file_kind(F.col("file_path")) == kind)


def latest_line_ratings(lines: DataFrame, kind: str = "train") -> DataFrame:
    """One rating per pair from the good lines of ``kind`` files; the last line wins.

    Lines are ordered by file_path (byte order) and then line_no.
    """
    good = good_lines_of_kind(lines, kind)
    return (
        good.groupBy("user_id", "business_id")
        .agg(F.max(F.struct("file_path", "line_no", "rating")).alias("_last"))
        .select("user_id", "business_id", F.col("_last.rating").alias("rating"))
    )


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Read rating text files into ``file_path, line_no, line`` rows.

    ``line_no`` is the 1-based line number within each file.  Files are read
    as text (splittable, in parallel); a line's position is fixed by its
    file, the byte offset of its split and its place within the split, and
    lines are then numbered per file with the distributed numbering of
    :func:`corate.operators.indexing.number_within_groups`.
    """
    raw = spark.read.format("text").option("recursiveFileLookup", "true").load(path)
    located = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    numbered = number_within_groups(located, ["file_path"], ["_block", "_seq"], "line_no")
    return numbered.select("file_path", "line_no", "line")


def read_ratings(spark: SparkSession, path: str, on_bad: str = "error") -> DataFrame:
    """Typed ratings ``user_id, business_id, rating`` from rating text files under ``path``.

    Header lines are dropped wherever they occur and blank lines are skipped.
    With ``on_bad="error"`` a bad line fails the job when it is read (Spark's
    ``raise_error``, naming the file and line); with ``on_bad="drop"`` it is
    left out (see :func:`bad_rating_lines` for a quarantine).
    """
    classified = classify_lines(read_rating_files(spark, path))
    good = F.col("line_class") == "good"
    if on_bad == "error":
        message = F.concat(F.lit("bad rating line "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"))
        keep = F.when(F.col("line_class") == "bad", F.raise_error(message).cast("boolean")).otherwise(good)
    elif on_bad == "drop":
        keep = good
    else:
        raise ValueError("on_bad must be 'error' or 'drop'")
    return classified.where(keep).select("user_id", "business_id", "rating")
