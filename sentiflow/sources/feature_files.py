"""JSON-lines feature files: one ``{"features": [...], "sentiment": n}`` per line.

Lines are parsed once into a variant and checked without failing the job, so
that a bad line can be quarantined with its reason instead of stopping a load.
A line is *valid* when it is a JSON object whose ``features`` is an array of
exactly ``length`` integers and whose ``sentiment`` is a number; a *blank*
line holds only whitespace and is skipped.

The reason for an invalid line is the first that applies:
``json`` (not a JSON object), ``features_missing`` (absent or null),
``features_type`` (not an array, or an element not an integer), ``length``
and ``sentiment_missing`` (absent, null or not a number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.config import SEQUENCE_LENGTH
from sentiflow.functions.text import WHITESPACE_CLASS
from sentiflow.session import spread

_FIELDS = "struct<features: variant, sentiment: variant, twitterid: variant>"
_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def split_of(path: Column) -> Column:
    """The folder after ``features/`` in a feature-file path."""
    return F.regexp_extract(path, r"(?:^|/)features/([^/]+)/", 1)


def classify_feature_lines(lines: DataFrame, *, line_col: str = "line", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add parsed fields and a ``reason`` column to raw feature lines.

    Added columns: ``blank`` boolean; ``reason`` (null for a valid line, the
    string ``blank`` for a blank one); ``n_features`` (array length when
    features is an array); ``features array<int>``, ``sentiment bigint``,
    ``sentiment_value double`` and ``twitterid bigint`` as parsed.
    """
    line = F.col(line_col)
    # The parser ignores what follows a complete value, so the line is parsed as
    # the first of two list items: text after its object breaks the list.  The
    # second is the line's own digest, which the line cannot hold.
    end = F.md5(line.cast("binary"))
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), end, F.lit('"]')))
    whole = (F.try_variant_get(listed, "$[1]", "string") == end) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    obj = F.when(whole, F.try_variant_get(listed, "$[0]", _FIELDS))
    # Parse once per line: the parsed parts come out of a one-element unnest,
    # which later filters (on the reason) cannot be pushed beneath, so the
    # parse is never repeated inside a pushed-down predicate.
    parts = F.struct(
        obj.alias("_obj"),
        F.schema_of_variant(obj["features"]).alias("_ftype"),
        F.try_variant_get(obj["features"], "$", "array<bigint>").alias("_arr"),
        F.schema_of_variant(obj["sentiment"]).alias("_stype"),
    )
    staged = lines.select("*", F.inline(F.array(parts)))
    feats = F.col("_obj.features")
    sent = F.col("_obj.sentiment")
    arr = F.col("_arr")
    is_array = F.col("_ftype").startswith("ARRAY<")
    ints_only = (
        (F.col("_ftype") == "ARRAY<BIGINT>")
        & ~F.exists(arr, lambda x: x.isNull() | (x < _INT_MIN) | (x > _INT_MAX))
    ) | (is_array & (F.size(arr) == 0))
    blank = line.rlike("^" + WHITESPACE_CLASS + "*$")
    reason = (
        F.when(blank, F.lit("blank"))
        .when(F.col("_obj").isNull(), F.lit("json"))
        .when(feats.isNull() | F.is_variant_null(feats), F.lit("features_missing"))
        .when(~is_array | ~ints_only, F.lit("features_type"))
        .when(F.size(arr) != length, F.lit("length"))
        .when(sent.isNull() | ~F.col("_stype").rlike(_NUMBER_TYPES), F.lit("sentiment_missing"))
    )
    sentiment_value = F.try_variant_get(sent, "$", "double")
    out = staged.withColumns(
        {
            "blank": blank,
            "reason": reason,
            "n_features": F.when(is_array, F.size(arr)).cast("int"),
            "features": F.transform(arr, lambda x: x.cast("int")),
            "sentiment_value": sentiment_value,
            "sentiment": F.try_variant_get(sent, "$", "bigint"),
            "twitterid": F.try_variant_get(F.col("_obj.twitterid"), "$", "bigint"),
        }
    )
    return out.drop("_obj", "_ftype", "_arr", "_stype")


def feature_lines(df: DataFrame, *, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Classified lines of a ``(path, line_no, line)`` table, with ``split``."""
    return classify_feature_lines(spread(df).withColumn("split", split_of(F.col("path"))), length=length)


def valid_records(classified: DataFrame) -> DataFrame:
    """Valid lines: ``split, path, line_no, features, sentiment, twitterid, label``."""
    return classified.where(F.col("reason").isNull()).select(
        "split",
        "path",
        "line_no",
        "features",
        "sentiment",
        "twitterid",
        (F.col("sentiment_value") / 4).alias("label"),
    )


def invalid_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: non-blank lines that are not valid, with the reason."""
    return classified.where(F.col("reason").isNotNull() & ~F.col("blank")).select(
        "split", "path", "line_no", "reason", "n_features", "twitterid"
    )


def fail_on_invalid(classified: DataFrame) -> DataFrame:
    """Strict load: the job fails on the first invalid line, naming it.

    The message carries the path, the line number and the tweet id when the
    line has one.  Blank lines are skipped.
    """
    message = F.concat_ws(
        " ",
        F.lit("invalid feature line:"),
        F.col("path"),
        F.concat(F.lit("line "), F.col("line_no").cast("string")),
        F.concat(F.lit("reason "), F.col("reason")),
        F.when(F.col("twitterid").isNotNull(), F.concat(F.lit("twitterid "), F.col("twitterid").cast("string"))),
    )
    checked = classified.where(~F.col("blank")).where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    )
    return checked


def read_feature_files(spark: SparkSession, path: str | list[str], *, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Read every JSON-lines file under ``path`` (one folder or several) into classified lines.

    Lines get their 1-based number within their file; the split is taken from
    the ``features/<split>/`` folder of each file's path.
    """
    from sentiflow.sources.text_lines import read_numbered_lines

    lines = read_numbered_lines(spark, path, per_file=True)
    table = lines.select(
        F.col("file_path").alias("path"),
        (F.col("line_index") + 1).alias("line_no"),
        "line",
    )
    return feature_lines(table, length=length)
