"""Labelled CSV files encoded as windows-1252.

Files arrive as whole-file binary rows (``path``, ``content``), either from a
table or from ``spark.read.format("binaryFile")``.  Each file is decoded and
parsed on its own, so files with different header layouts can be read
together: columns are found by header name.

Decoding reads the bytes as ISO-8859-1 and translates the 27 characters where
Windows-1252 differs, which needs no session-wide charset setting.  Records end
at LF or CRLF outside quotes; a quoted field may hold commas, line breaks and
doubled quotes (one quote each), and text after its closing quote belongs to it.
Blank lines are no records.

Files of any size are read as physical lines instead, which many tasks parse: see
``parse_csv_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.entities import LATIN1_TO_CP1252_FROM, LATIN1_TO_CP1252_TO
from sentiflow.functions.text import WHITESPACE_CLASS
from sentiflow.operators.numbering import number_rows
from sentiflow.session import spread
from sentiflow.sources.text_lines import read_numbered_lines

# One record: fields up to a line break.  A quote opens a quoted field, which may
# span lines, only as its first character; elsewhere it is an ordinary one.
# Possessive quantifiers keep long fields off the stack.
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
_RECORD = f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"
# One field with the comma before it; records are matched with a leading comma
# added, so that an empty first field is not skipped.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
# A quoted field, and what follows its closing quote.
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def decode_windows_1252(content: Column) -> Column:
    """Text of windows-1252 bytes."""
    return F.translate(F.decode(content, "ISO-8859-1"), LATIN1_TO_CP1252_FROM, LATIN1_TO_CP1252_TO)


def _unquote(field: Column) -> Column:
    inner, rest = (F.regexp_extract(field, _QUOTED, group) for group in (1, 2))
    quoted = field.startswith('"') & field.rlike(_QUOTED)
    return F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def split_fields(record: Column) -> Column:
    """Unquoted fields of one CSV record."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), _unquote)


def _labelled_fields(fields: Column, header: Column) -> list[Column]:
    return [
        F.trim(_field_named(fields, header, "Sentiment")).try_cast("bigint").alias("sentiment"),
        _field_named(fields, header, "Tweet").alias("tweet"),
    ]


def _field_named(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def parse_labelled_csv(files: DataFrame, *, content_col: str = "content", keep: tuple[str, ...] = ("path", "split")) -> DataFrame:
    """One row per CSV record: ``keep`` columns, ``record_no``, sentiment, tweet.

    ``record_no`` is the 1-based position after the header.  ``sentiment`` is
    the Sentiment field as an integer (null when empty); ``tweet`` is the Tweet
    field exactly as decoded.
    """
    text = decode_windows_1252(F.col(content_col))
    records = F.filter(
        F.regexp_extract_all(text, F.lit(_RECORD), 0),
        lambda r: ~r.rlike("^" + WHITESPACE_CLASS + "*$"),
    )
    staged = spread(files).select(*keep, records.alias("_records")).select(
        *keep,
        split_fields(F.element_at("_records", 1)).alias("_header"),
        F.slice("_records", 2, 1 << 30).alias("_tail"),
    )
    # Unnest only the records; the small header array rides along, the file's
    # text does not.
    exploded = staged.select(*keep, "_header", F.posexplode("_tail").alias("_pos", "_record"))
    # A file arrives as one row, so its records start out in one task; spread
    # them by (file, position) so that a large file's records are parsed, and
    # later featurized, by many tasks.
    exploded = exploded.repartition(*[F.col(k) for k in keep], F.col("_pos"))
    fields = exploded.withColumn("_fields", split_fields(F.col("_record")))
    header = F.col("_header")
    return fields.select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        *_labelled_fields(F.col("_fields"), header),
    )


# --- Files as physical lines --------------------------------------------------

# Lines whose quotes are followed by one task; a file may have any number of them.
BLOCK_LINES = 1 << 16
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
# A line after which a quoted field is still open, if none is open before it.
_LEAVES_OPEN = rf'^(?:{_CLOSED_FIELD},)*+"(?:[^"]++|"")*+$'


def _follow_quotes(df: DataFrame, within: list[str], order: str) -> DataFrame:
    """Add what stands between the start of a group and each row: ``_turned``, ``_set``.

    Each row either flips the state of being inside quotes (``flips``), sets it to
    ``sets``, or leaves it (null).  The state before a row is that at the start of
    the group, or ``_set`` if not null, flipped if ``_turned`` is odd.
    """
    ordered = Window.partitionBy(*within).orderBy(order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.sum(F.col("flips").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    counted = df.withColumn("_turns", turns)
    since = counted.withColumn("_sets", F.col("sets").cast("int").bitwiseXOR(F.col("_turns").cast("int").bitwiseAND(1)))
    return since.withColumn("_set", F.last("_sets", True).over(before)).withColumn("_turned", (F.col("_turns") - F.col("flips").cast("int")).cast("int"))


def _inside(start: Column) -> Column:
    return F.coalesce(F.col("_set"), start).bitwiseXOR(F.col("_turned").bitwiseAND(1))


def join_csv_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """CSV records, as ``path``, ``line_no`` of the first line, and ``record``.

    ``lines`` has a row per physical line: ``path``, ``line_no`` and ``text``
    without the line feed.  Whether a line starts inside quotes depends on all lines
    before it.  So each line says what it does to that state, blocks of lines add
    this up in parallel, and a table with a row per block passes the state on.
    """
    quoted = F.col("text").contains('"')
    opens, stays = F.col("text").rlike(_LEAVES_OPEN), F.concat(F.lit('"'), F.col("text")).rlike(_LEAVES_OPEN)
    effects = lines.select("path", "line_no", "text", F.floor(F.col("line_no") / block_lines).alias("block"), F.when(quoted, F.struct(opens.alias("out"), stays.alias("in"))).alias("end"))
    marked = effects.withColumn("flips", F.coalesce(F.col("end.out") & ~F.col("end.in"), F.lit(False))).withColumn(
        "sets", F.when(F.col("end.out") == F.col("end.in"), F.col("end.out"))
    ).drop("end")
    followed = _follow_quotes(marked, ["path", "block"], "line_no")

    def last_start(state: int) -> Column:
        return F.max(F.when(_inside(F.lit(state)) == 0, F.col("line_no")))

    total = F.max("_turns").cast("int").bitwiseAND(1)
    last_set = F.max_by("_sets", F.when(F.col("_sets").isNotNull(), F.col("line_no")))
    blocks = followed.groupBy("path", "block").agg(
        last_set.bitwiseXOR(total).cast("boolean").alias("sets"), (last_set.isNull() & (total == 1)).alias("flips"),
        last_start(0).alias("start_out"), last_start(1).alias("start_in"),
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    states = _follow_quotes(blocks, ["path"], "block").withColumn("inside", _inside(F.lit(0))).withColumn(
        "carried", F.last(F.when(F.col("inside") == 0, F.col("start_out")).otherwise(F.col("start_in")), True).over(earlier)
    ).select("path", "block", "inside", "carried")

    upto = Window.partitionBy("path", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    own = F.last(F.when(_inside(F.col("inside")) == 0, F.col("line_no")), True).over(upto)
    grouped = followed.join(states, ["path", "block"]).select("path", "line_no", "text", F.coalesce(own, "carried").alias("first"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    return grouped.groupBy("path", F.col("first")).agg(parts.alias("parts")).select(
        "path", F.col("first").alias("line_no"), F.regexp_replace(F.array_join("parts.text", "\n"), "\r$", "").alias("record")
    )


def parse_csv_lines(lines: DataFrame, *, bytes_col: str = "bytes", block_lines: int = BLOCK_LINES) -> DataFrame:
    """Labelled records of files stored as physical lines: ``path``, ``record_no``, sentiment, tweet.

    ``lines`` has a row per line: ``path``, ``line_no`` and the line's bytes, with or
    without the line feed, in any order.  The rows are those of parsing each file in
    one piece, but no task ever holds a whole file.
    """
    text = F.regexp_replace(decode_windows_1252(F.col(bytes_col)), r"\n$", "")
    records = join_csv_lines(spread(lines).select("path", "line_no", text.alias("text")), block_lines)
    filled = records.where(~F.col("record").rlike("^" + WHITESPACE_CLASS + "*$"))
    numbered = number_rows(filled, ["line_no"], group_by=["path"], index_col="record_no").withColumn("fields", split_fields(F.col("record")))
    headers = numbered.where("record_no = 0").select("path", F.col("fields").alias("header"))
    return numbered.where("record_no > 0").join(headers, "path").select("path", "record_no", *_labelled_fields(F.col("fields"), F.col("header")))


def read_large_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled CSV files of any size under ``path`` (a folder or glob).

    Byte ranges of one file are read and parsed by different tasks.  The split is
    the name of each file's parent folder.
    """
    lines = read_numbered_lines(spark, path, per_file=True, line_end="\n").select(
        F.col("file_path").alias("path"), F.col("line_index").alias("line_no"), F.col("line").cast("binary").alias("bytes")
    )
    return parse_csv_lines(lines).withColumn("split", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1))


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled CSV files under ``path`` (a folder or glob).

    The split is the name of each file's parent folder.
    """
    files = spark.read.format("binaryFile").load(path).select(
        "path",
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("split"),
        "content",
    )
    return parse_labelled_csv(files)
